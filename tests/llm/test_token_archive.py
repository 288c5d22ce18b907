"""Token archives: exact round trips, and ids equal to the library's for whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from heldout.llm.storage import Run
from heldout.llm.token_archive import FrequencyTable, archived_tokens, decode_block, encode_block, read_token_archive, write_token_archive
from heldout.llm.word_encoder import WordEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, WORD_BPE = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("n", [1, 2, 255, 3000, 70_000, 400_000])
@pytest.mark.parametrize("vocabulary", [1, 50_000])
def test_blocks_decode_to_their_ids(n, vocabulary):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n) - 1, vocabulary - 1)
    table = FrequencyTable(FrequencyTable.scale(np.bincount(ids)))
    data = encode_block(ids, table)
    assert (decode_block(data, table) == ids).all()
    if n > 100_000 and vocabulary > 1:
        p = np.bincount(ids)[np.unique(ids)] / n
        assert len(data) * 8 / n < -(p * np.log2(p)).sum() * 1.08 + 0.3
        damaged = bytearray(data)
        damaged[len(data) // 2] ^= 1
        with pytest.raises(ValueError):
            decode_block(bytes(damaged), table)


TEXTS = ["", " ", "a  b", " a b ", "x\n y", "x \n\ny z", "it's  's", "<|endoftext|> a<|endoftext|>", "É é ́x", "tab\t tab", "\x1c a \x85b", "a " * 50, "word" * 900]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_cached_words_give_the_ids_of_whole_texts(path):
    with open(path, "rb") as f:
        encoder = WordEncoder(f.read())
    whole = library(path)
    for text in TEXTS * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(text), repr(text)


def test_all_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = sorted(tuple(r) for r in archived_tokens(spark, tables).collect())
    whole, want, start = library(BYTE_BPE), [], 0
    for r in sorted(spark.read.parquet(f"{tables}/documents.parquet").collect()):
        ids = [*whole(r.text), 2]
        want.append((r.doc_id, start, len(ids), digest(ids)))
        start += len(ids)
    assert got == want


def test_odd_rows_in_many_blocks(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 0) for i in range(90)] + [(None, None, 0), (3, "again", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    path = Run(spark, "archive-test").path("archive")
    write_token_archive(docs, BYTE_BPE, path, end_id=2, block_ids=40, partition_bytes=700)
    got = sorted((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in read_token_archive(spark, path).collect())
    whole, start = library(BYTE_BPE), 0
    for (at, doc_id, n, ids), (want_id, text, _) in zip(got, sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], (r[1] or "").encode())), strict=True):
        expected = [*whole(text), 2]
        assert (at, doc_id, n, np.frombuffer(ids, "<u4").tolist()) == (start, want_id, len(expected), expected)
        start += n


def test_empty_table(spark):
    path = Run(spark, "archive-empty").path("archive")
    write_token_archive(spark.createDataFrame([], "doc_id long, text string"), BYTE_BPE, path, end_id=2)
    assert read_token_archive(spark, path).count() == 0
