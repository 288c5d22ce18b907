"""Packing: cuts by brute force, and every id in exactly one piece, in order, with little padding."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from heldout.llm.packing import choose_cuts, pack_documents, packed_sequences

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(docs):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in docs}


def check_sequences(pieces, window):
    """Offsets are gapless, no sequence is too long; returns the share of padding."""
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset and p.length > 0
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= window
    padding = sum(window - n for n in sequences.values() if n & (n - 1))
    return padding / (padding + sum(sequences.values()))


def test_cuts_are_the_cheapest():
    rnd = random.Random(1)
    for _ in range(150):
        places = np.cumsum([rnd.randint(1, 6) for _ in range(rnd.randint(1, 9))])
        penalties = np.array([rnd.choice([0, 1, 3]) for _ in places])

        def cost(cuts):
            edges = [0, *cuts]
            spans = [b - a for a, b in zip(edges, edges[1:])]
            return sum(8 - s for s in spans) + sum(int(penalties[list(places).index(c)]) for c in cuts) if max(spans) <= 8 else 10**9

        last = int(places[-1])
        options = [(*c, last) for n in range(len(places)) for c in combinations(places[:-1].tolist(), n)]
        assert cost(choose_cuts(places, penalties, 8)) == min(map(cost, options))


def test_all_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    pieces = packed_sequences(spark, tables).collect()
    ids = library_ids([(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()])
    place = dict.fromkeys(ids, 0)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[p.doc_id]
        assert (p.start, p.doc_tokens) == (place[p.doc_id], len(own))
        assert p.ids_crc32 == zlib.crc32(np.array(own[p.start : p.start + p.length], dtype="<u4").tobytes())
        place[p.doc_id] += p.length
    assert place == {i: len(x) for i, x in ids.items()}
    assert check_sequences(pieces, 2048) < 0.01
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert order == sorted(order)


def test_odd_rows(spark):
    rows = [(5, None, 1), (5, "", 1), (None, "One. Two! Three?", 1), (7, "no end " * 3000, 1), (8, "a. " * 900, 1), (8, "a. " * 900, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = pack_documents(docs, WORD_BPE, end_id=1, window=256, block_ids=500).collect()
    assert sum(p.length for p in pieces) == sum(len(library_ids([(0, t)])[0]) for _, t, _ in rows)
    check_sequences(pieces, 256)
    assert pack_documents(docs.limit(0), WORD_BPE, end_id=1).count() == 0
