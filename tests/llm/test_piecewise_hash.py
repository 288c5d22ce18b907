"""Piecewise fingerprints: the chain of documents by brute force, and what likeness tells apart."""

from __future__ import annotations

import hashlib
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from heldout.llm.piecewise_hash import compare_with_next, document_fingerprints, likeness, piecewise_fingerprint


def expected(docs):
    docs = sorted(((i, t or "") for i, t in docs), key=lambda d: (d[0] is None, -(d[0] or 0), d[1].encode()))
    out = []
    for k, (i, t) in enumerate(docs):
        nxt, half = docs[(k + 1) % len(docs)][1], len(t) // 2
        edited = t[: len(t) - half] + nxt[:half]
        out.append((i, len(t), hashlib.sha256(edited.encode()).hexdigest(), piecewise_fingerprint(t), piecewise_fingerprint(edited), piecewise_fingerprint(nxt)))
    return sorted(out, key=str)


@pytest.mark.parametrize("partition_bytes", [1 << 16, 1 << 30])
def test_all_documents(spark, small_tables, partition_bytes):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    got = sorted((tuple(r) for r in compare_with_next(docs, partition_bytes).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [(3, None), (3, "b"), (3, "b"), (None, "x" * 500_000), (9, "é" * 7), (1, "short"), (0, "")]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, part int, edge string")
    assert sorted((tuple(r) for r in compare_with_next(docs, 100).collect()), key=str) == expected(rows)
    assert compare_with_next(docs.limit(0)).count() == 0
    one = compare_with_next(docs.where("doc_id = 9")).collect()
    assert [tuple(r) for r in one] == expected([(9, "é" * 7)])


def test_likeness_of_edited_and_unrelated_texts(spark, small_tables):
    got = document_fingerprints(spark, small_tables).where("n_chars > 500").collect()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert 0.35 < median(r.near_edited for r in got) < 0.8
    assert median(r.near_next for r in got) < 0.05


def test_small_edit_keeps_most_of_the_fingerprint(spark):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(3000)]
    text = " ".join(words)
    words[1500] = "changed words in the middle"
    pairs = [(piecewise_fingerprint(text), piecewise_fingerprint(" ".join(words))), ("0::", "0::"), ("0::", piecewise_fingerprint("a"))]
    df = spark.createDataFrame(pairs, "x string, y string").select(likeness("x", "y").alias("s"), F.length("x"))
    got = [r.s for r in df.collect()]
    assert got[0] > 0.9 and got[1] == 1 and got[2] == 0
