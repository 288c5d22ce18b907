"""Edge cases of counting and scoring: merges, identical rows, wide sums, zero and empty corpora."""

from __future__ import annotations

import pytest

from heldout.operators import counting, estimation
from heldout.operators.reports import repeated_deliveries
from heldout.plans import build as plan
from heldout.workspace import run_folder

SCHEMA = "w1 string, w2 string, w3 string, unit string, occurrences bigint, fold int"


def build_of(spark, rows):
    folded = spark.createDataFrame(rows, SCHEMA)
    return plan.counts_and_stats(counting.count_by_fold(folded), run_folder(spark, "regression"))


def test_merge_partial_counts(spark):
    a = spark.createDataFrame([("a", "b", "c", 2, 0)], "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    b = spark.createDataFrame([("a", "b", "c", 1, 4)], "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    assert [tuple(r) for r in counting.merge_partial_counts(a, b).collect()] == [("a", "b", "c", 3, 4)]


def test_identical_joined_rows_both_count(spark):
    b = build_of(spark, [("a", "b", "c", "1", 2, 0), ("a", "b", "c", "2", 2, 1)])
    assert [tuple(r)[3:] for r in b.pooled.collect()] == [(2, 4)]
    assert [r.prob for r in b.model.collect()] == [0.5]


def test_one_record(spark):
    b = build_of(spark, [("a", "b", "c", "1", 5, 0)])
    assert [tuple(r)[3:] for r in b.pooled.collect()] == [(2, 5)]
    assert [r.prob for r in b.model.collect()] == [0.5]


def test_wide_sums_do_not_wrap(spark):
    b = build_of(spark, [("a", "b", "c", "1", 2_000_000_000, 0), ("a", "b", "c", "2", 2_000_000_000, 0)])
    assert [(r.r0, r.r1) for r in b.counts.collect()] == [(4_000_000_000, 0)]
    assert [r.prob for r in b.model.collect()] == [0.5]


def test_zero_total_gives_null_score(spark):
    b = build_of(spark, [("a", "b", "c", "1", 0, 0)])
    assert b.n == 0
    assert [r.prob for r in b.model.collect()] == [None]


def test_empty_corpus(spark):
    b = build_of(spark, [])
    assert b.n == 0
    assert b.model.count() == 0
    total = counting.corpus_total(spark.createDataFrame([], SCHEMA))
    assert total.first()["n"] == 0


def test_attach_total_as_table(spark):
    pooled = spark.createDataFrame([("a", "b", "c", 2, 4)], "w1 string, w2 string, w3 string, n_sum bigint, t_sum bigint")
    total = spark.createDataFrame([(4,)], "n bigint")
    scored = estimation.score_trigrams(estimation.attach_corpus_total(pooled, total))
    assert [r.prob for r in scored.collect()] == [pytest.approx(0.5)]


def test_deliveries_are_compared_by_their_sets_of_records(spark):
    rows = [("a", 1, 1, "x"), ("a", 1, 1, "x"), ("a", 2, 1, "x"), ("b", 1, 1, "x"), ("b", 2, 1, "x"), ("b", 2, 2, "x"), ("c", 1, 1, "x"), ("c", 1, 1, "x")]
    lines = spark.createDataFrame(rows, "shard string, second int, seq_key long, line string").selectExpr("shard", "timestamp_seconds(second) as landed_at", "seq_key", "line")
    got = repeated_deliveries(lines, run_folder(spark, "deliveries-test")).select("shard", "n_deliveries", "same_records")
    assert sorted(map(tuple, got.collect())) == [("a", 2, True), ("b", 2, False)]
