"""A hand-made eleven-record corpus with every stage's expected values in exact fractions.

Words use the letters a-z for legibility; the alphabet is then [a-z].
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heldout.operators import counting, estimation, ranking
from heldout.plans import build as plan
from heldout.workspace import run_folder

# (ngram, unit, occurrences, fold given to the counter, fold from the seed-42 hash)
RECORDS = [
    ("a b c", "2000", 2, 0, 1),
    ("a b c", "2001", 1, 0, 1),
    ("a b c", "2002", 4, 1, 1),
    ("a b d", "2000", 1, 0, 1),
    ("a b d", "2001", 2, 1, 0),
    ("a b e", "2000", 1, 0, 0),
    ("a b f", "2000", 1, 0, 1),
    ("ab a a", "2000", 1, 1, 1),
    ("b c d", "2000", 2, 1, 1),
    ("b c e", "2000", 3, 0, 0),
    ("b c e", "2001", 1, 1, 0),
]

STATS = [
    (0, 0, 2, 3),
    (0, 1, 3, 2),
    (0, 3, 2, 5),
    (1, 0, 2, 2),
    (1, 1, 2, 3),
    (1, 2, 2, 1),
    (1, 4, 1, 3),
]

# trigram, r0, r1, n_sum, t_sum, prob, rank
MODEL = [
    ("a b c", 3, 4, 3, 8, 8 / (19.0 * 3.0), 1),
    ("a b e", 1, 0, 5, 4, 4 / (19.0 * 5.0), 2),
    ("a b f", 1, 0, 5, 4, 4 / (19.0 * 5.0), 3),
    ("a b d", 1, 2, 5, 3, 3 / (19.0 * 5.0), 4),
    ("ab a a", 0, 1, 4, 6, 6 / (19.0 * 4.0), 1),
    ("b c e", 3, 1, 4, 8, 8 / (19.0 * 4.0), 1),
    ("b c d", 0, 2, 4, 4, 4 / (19.0 * 4.0), 2),
]


@pytest.fixture(scope="module")
def folded(spark):
    rows = [(*g.split(" "), unit, occ, fold) for g, unit, occ, fold, _ in RECORDS]
    return spark.createDataFrame(rows, "w1 string, w2 string, w3 string, unit string, occurrences bigint, fold int")


@pytest.fixture(scope="module")
def golden(spark, folded):
    return plan.counts_and_stats(counting.count_by_fold(folded), run_folder(spark, "golden"))


def test_hashed_folds(folded):
    got = counting.assign_folds(folded.drop("fold"), seed=42).select("w1", "w2", "w3", "unit", "fold").collect()
    expected = {(*g.split(" "), unit): hashed for g, unit, _, _, hashed in RECORDS}
    assert {(r.w1, r.w2, r.w3, r.unit): r.fold for r in got} == expected


def test_total_and_stats(golden):
    assert golden.n == 19
    assert sorted(tuple(r) for r in golden.stats.select("fold", "r", "n_r", "t_r").collect()) == STATS


def test_counts_pooled_model(golden):
    counts = {(r.w1, r.w2, r.w3): (r.r0, r.r1) for r in golden.counts.collect()}
    pooled = {(r.w1, r.w2, r.w3): (r.n_sum, r.t_sum) for r in golden.pooled.collect()}
    model = {(r.w1, r.w2, r.w3): r.prob for r in golden.model.collect()}
    for g, r0, r1, n_sum, t_sum, prob, _ in MODEL:
        key = tuple(g.split(" "))
        assert counts[key] == (r0, r1)
        assert pooled[key] == (n_sum, t_sum)
        assert model[key] == prob
    assert len(model) == len(MODEL)
    assert sum(model.values()) == pytest.approx(281 / 570, rel=1e-12)


def test_unfused_join_and_pool_agree(golden):
    joined = estimation.join_class_stats(estimation.unpivot_folds(golden.counts), golden.stats)
    assert joined.count() == 2 * golden.counts.count()
    pooled = estimation.pool_fold_stats(joined)
    a = sorted(tuple(r) for r in pooled.collect())
    b = sorted(tuple(r) for r in golden.pooled.collect())
    assert a == b


def test_ranked_output_order(spark, golden):
    work = run_folder(spark, "golden-order")
    ordered = ranking.order_model(golden.model, work).orderBy("position").collect()
    assert [" ".join((r.w1, r.w2, r.w3)) for r in ordered] == [m[0] for m in MODEL]
    assert [r.position for r in ordered] == list(range(1, len(MODEL) + 1))
    top = {(r.w1, r.w2, r.w3): r.rank for r in ranking.top_next_words(golden.model, 5).collect()}
    assert top == {tuple(g.split(" ")): rank for g, *_, rank in MODEL}


def test_swapping_fold_labels_keeps_scores(spark, folded, golden):
    swapped = folded.withColumn("fold", 1 - F.col("fold"))
    other = plan.counts_and_stats(counting.count_by_fold(swapped), run_folder(spark, "golden-swapped"))
    a = sorted(tuple(r) for r in golden.model.collect())
    b = sorted(tuple(r) for r in other.model.collect())
    assert a == b


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_partitioning_does_not_change_counts(spark, folded, golden, partitions):
    counts = counting.count_by_fold(folded.repartition(partitions))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in golden.counts.collect())


def test_ranks_by_position_equal_window_ranks(spark, golden):
    window = {tuple(r)[:3]: r.rank for r in ranking.top_next_words(golden.model, 10).collect()}
    by_position = ranking.rank_by_position(golden.model.repartition(3), run_folder(spark, "golden-rank"))
    assert {tuple(r)[:3]: r.rank for r in by_position.collect()} == window


def test_class_statistics_from_count_patterns(golden):
    from heldout.operators import estimation

    from_patterns = estimation.class_stats_from_patterns(estimation.count_patterns(golden.counts))
    assert sorted(tuple(r) for r in from_patterns.select("fold", "r", "n_r", "t_r").collect()) == STATS
