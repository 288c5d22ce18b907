"""Physical plans: no Python in the hot path, pruned scans, broadcast class table, pre-shuffle top-k."""

from __future__ import annotations

import pytest

from heldout.operators import cleaning, counting, ranking
from heldout.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, small_tables):
    return jobs.corpus_counts(spark, small_tables, "plans")


def test_counting_reads_only_the_line_column(spark, small_tables):
    lines = jobs.corpus(spark, small_tables)
    counts = counting.count_by_fold(counting.assign_folds(cleaning.clean_records(lines)))
    text = plan_text(counts)
    formatted = spark._jvm.PythonSQLUtils.explainString(counts._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<line:string>" in formatted
    assert "partial_sum" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_scoring_broadcasts_the_class_table(build):
    text = plan_text(build.model)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "Exchange hashpartitioning" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_limits_each_pair_before_the_shuffle(build):
    text = plan_text(ranking.top_next_words(build.model, 5))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_broadcast_is_refused_beyond_the_limits(spark, build):
    from heldout.operators.estimation import checked_broadcast

    hinted = checked_broadcast(build.stats, limit=10**9)
    refused = checked_broadcast(build.stats, limit=0)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in refused._jdf.queryExecution().logical().toString().lower()


def test_counting_with_quarantine_scans_the_lines_once(spark, small_tables):
    from heldout.operators.counting import count_with_malformed

    text = plan_text(count_with_malformed(jobs.corpus(spark, small_tables)))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert not any(node in text for node in PYTHON_NODES)


def test_document_counting_and_ranking_stay_in_the_jvm(spark, small_tables, build):
    from heldout.operators import documents

    docs = jobs.table(spark, small_tables, "documents")
    counted = plan_text(counting.count_by_fold(documents.folded_document_positions(docs)))
    ranked = plan_text(ranking.top_next_words(build.model, 5))
    for text in (counted, ranked):
        assert not any(node in text for node in PYTHON_NODES)
    assert counted.count("Exchange hashpartitioning") == 1
