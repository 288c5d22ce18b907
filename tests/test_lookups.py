"""Lookups by hand-written rows, whether or not the requests can be broadcast, and a release check that can fail."""

from __future__ import annotations

import pytest

from heldout.operators import ranking, reports
from heldout.plans import jobs
from heldout.workspace import run_folder

MODEL = [("a", "b", "x", 0.3), ("a", "b", "y", 0.5), ("a", "b", "z", 0.3), ("a", "c", "x", 0.1), ("d", "b", "x", 0.2)]


@pytest.mark.parametrize("limit", [0, 1000])
def test_answers_are_the_expected_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(ranking, "BROADCAST_ROW_LIMIT", limit)
    model = spark.createDataFrame(MODEL, "w1 string, w2 string, w3 string, prob double")
    requests = [(1, "a", "b", 2), (2, "a", "b", None), (3, "a", "b", 0), (4, None, "b", 1), (5, "q", "b", 1), (6, "a", "c", 9)]
    asked = spark.createDataFrame(requests, "request_id long, w1 string, w2 string, k int")
    got = ranking.answer_requests(model, asked, run_folder(spark, "lookup-test")).collect()
    expected = [(1, 1, "y", 0.5), (1, 2, "x", 0.3), (2, 1, "y", 0.5), (2, 2, "x", 0.3), (2, 3, "z", 0.3), (6, 1, "x", 0.1)]
    assert sorted((r.request_id, r["rank"], r.w3, r.prob) for r in got) == expected
    best = ranking.predict_next_words(model, asked, k=1).collect()
    assert sorted((r.w1, r.w2, r.w3, r["rank"]) for r in best) == [("a", "b", "y", 1), ("a", "c", "x", 1)]


def test_release_check_notices_lost_counts(spark, small_tables):
    build = jobs.corpus_counts(spark, small_tables, "lost-counts")
    n = jobs.corpus_total(spark, small_tables).first()["n"]
    whole = reports.model_invariants(build.counts, build.stats, build.model, n).first()
    assert whole.n == whole.sum_t_r == whole.sum_r0 + whole.sum_r1
    lost = reports.model_invariants(build.counts.limit(10), build.stats, build.model, n).first()
    assert lost.n != lost.sum_r0 + lost.sum_r1
