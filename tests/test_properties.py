"""Laws every build obeys, checked on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heldout.operators import cleaning, counting, reports
from heldout.plans import build as plan
from heldout.plans import jobs
from heldout.workspace import run_folder


@pytest.fixture(scope="module")
def corpus_build(spark, small_tables):
    return jobs.corpus_counts(spark, small_tables, "properties")


@pytest.fixture(scope="module")
def documents_build(spark, small_tables):
    return jobs.documents_build(spark, small_tables, "properties-documents")


@pytest.mark.parametrize("which", ["corpus_build", "documents_build"])
def test_totals_agree(request, which):
    b = request.getfixturevalue(which)
    sums = b.counts.agg(F.sum(F.col("r0") + F.col("r1"))).first()[0]
    t_r = b.stats.agg(F.sum("t_r")).first()[0]
    assert sums == t_r == b.n
    n_trigrams = b.counts.count()
    for fold in (0, 1):
        assert b.stats.where(F.col("fold") == fold).agg(F.sum("n_r")).first()[0] == n_trigrams


def test_scores_of_positive_counts(documents_build):
    stats = documents_build.model.agg(F.min("prob"), F.max("prob"), F.count("prob")).first()
    assert stats[0] > 0 and stats[1] <= 0.5
    assert stats[2] == documents_build.counts.count()


def test_joined_has_two_rows_per_trigram(corpus_build):
    assert corpus_build.joined.count() == 2 * corpus_build.counts.count()


def test_merging_shards_equals_counting_all(spark, small_tables, corpus_build):
    lines = jobs.corpus(spark, small_tables)
    shards = [r[0] for r in lines.select("shard").distinct().collect()]
    parts = [
        counting.count_by_fold(counting.assign_folds(cleaning.clean_records(lines.where(F.col("shard") == s))))
        for s in shards
    ]
    merged = counting.merge_partial_counts(*parts)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in corpus_build.counts.collect())


def test_repartitioned_input_gives_the_same_model(spark, small_tables, corpus_build):
    lines = jobs.corpus(spark, small_tables).repartition(5)
    other = plan.count_corpus_lines(lines, run_folder(spark, "repartitioned"), on_malformed="drop")
    assert sorted(tuple(r) for r in other.model.collect()) == sorted(tuple(r) for r in corpus_build.model.collect())


def test_approximate_distinct_counts_within_five_percent(spark, small_tables, data_dir):
    for tables in (small_tables, f"{data_dir}/sf0.01"):
        records = jobs.folded_corpus(spark, tables)
        est = reports.approx_distinct_trigrams(records).first()
        exact_trigrams = records.select("w1", "w2", "w3").distinct().count()
        exact_pairs = records.select("w1", "w2").distinct().count()
        assert abs(est.trigrams_est - exact_trigrams) <= 0.05 * exact_trigrams
        assert abs(est.pairs_est - exact_pairs) <= 0.05 * exact_pairs


def test_fail_policy_raises_on_malformed(spark, small_tables):
    lines = jobs.corpus(spark, small_tables)
    if cleaning.malformed_lines(lines).isEmpty():
        pytest.skip("no malformed lines in these tables")
    with pytest.raises(plan.MalformedCountsError):
        plan.count_corpus_lines(lines, run_folder(spark, "fail"), on_malformed="fail")


def test_large_k_ranking_equals_window_ranking(spark, corpus_build):
    from heldout.operators import ranking

    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    try:
        big = ranking.top_next_words(corpus_build.model, 5, run_folder(spark, "large-k"))
        got = sorted(tuple(r) for r in big.collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    expected = sorted(tuple(r) for r in ranking.top_next_words(corpus_build.model, 5).collect())
    assert got == expected


@pytest.mark.parametrize("policy", ["quarantine", "drop"])
def test_one_scan_counting_equals_separate_passes(spark, odd_tables, policy):
    lines = jobs.corpus(spark, odd_tables)
    build = plan.count_corpus_lines(lines, run_folder(spark, "one-scan"), on_malformed=policy)
    separate = counting.count_by_fold(counting.assign_folds(cleaning.clean_records(lines)))
    assert sorted(tuple(r) for r in build.counts.collect()) == sorted(tuple(r) for r in separate.collect())
    if policy == "quarantine":
        got = sorted(tuple(r) for r in spark.read.parquet(build.written["quarantine"]).collect())
        assert got == sorted(tuple(r) for r in cleaning.malformed_lines(lines).collect())


def test_stored_counts_quarantine_in_the_same_scan(spark, odd_tables):
    from heldout.sources import stage_text

    raw = jobs.table(spark, odd_tables, "count_lines")
    folder = run_folder(spark, "stored-one-scan")
    merged = plan.read_stored_counts(raw, folder)
    rows, bad = stage_text.parse_count_lines(raw)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(
        tuple(r) for r in counting.merge_partial_counts(rows).collect()
    )
    quarantined = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/quarantine").collect())
    assert quarantined == sorted(tuple(r) for r in bad.collect())
