"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from heldout.llm.byte_bpe import ByteBPE, byte_bpe_digests, cut_long, encode_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS, "rb") as f:
        return ByteBPE(f.read())


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = [
    "", " ", "  ", "\n", "a  b", "a \n b", "a\n\nb\n", "it's 'tis !'s ''s 's's 'res 'r 'l 'll'd we'velo", "don't  'stop '' 'x 'S",
    "1'2'3's½²x9", " a  b\x1cc\x85", "'", "x'", "x's", "x're", "x'r", "aaaa" * 5000, " é'm\t'm ", "日本語 テスト🙂🙂 ' '", "'s ", "'ll\n\nx", "<|endoftext|>",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_equal_library(bpe, library, text):
    ids = bpe.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()


def test_random_texts_equal_library(bpe, library):
    @settings(max_examples=600, deadline=None)
    @given(st.text(alphabet=st.sampled_from("asrevltmdS' \n\t!-1é ½"), max_size=200))
    def check(text):
        assert bpe.encode(text).tolist() == library.encode_ordinary(text)

    check()


def test_long_texts_are_cut_between_pieces(bpe, library):
    text = "word  two\n three 's " * 300
    assert "".join(cut_long(text, 50)) == text and len(list(cut_long(text, 50))) > 50
    assert [i for part in cut_long(text, 50) for i in library.encode_ordinary(part)] == library.encode_ordinary(text)


def test_all_documents(spark, data_dir, library):
    tables = f"{data_dir}/sf0.01"
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe_digests(spark, tables).collect()}
    want = {}
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = library.encode_ordinary(r.text or "")
        want[r.doc_id] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
    assert got == want


def test_null_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, n_tokens int")
    assert sorted((str(r.doc_id), r.n_tokens) for r in encode_texts(docs, RANKS).collect()) == [("2", 2), ("2", 2), ("None", 0)]
    assert encode_texts(docs.limit(0), RANKS).count() == 0
