"""Nearest neighbours: recall against brute force, exact scores and ties, odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heldout.llm.nearest_neighbours import CentroidGraph, embedding_neighbours, lengthen, nearest_neighbours


def brute_force(rows, is_query, k):
    rows = {i: np.array(v, dtype=float) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    out = {}
    for q in filter(is_query, rows):
        scores = sorted((-float((rows[q] * v).sum()), i) for i, v in rows.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def results(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


def recall(got, want):
    return sum(len({i for i, _ in got[q]} & {i for i, _ in w}) for q, w in want.items()) / sum(map(len, want.values()))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_embeddings(spark, data_dir, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet").collect()]
    got, want = results(embedding_neighbours(spark, f"{data_dir}/{tables}")), brute_force(rows, lambda i: i % 20 == 0, 20)
    assert got.keys() == want.keys() and recall(got, want) >= 0.9
    exact = dict(rows)
    for q, hits in got.items():
        assert len(hits) == len(want[q])
        assert all(abs(s - np.dot(np.array(exact[q], float), np.array(exact[i], float))) < 1e-12 for i, s in hits)


def test_many_lists_keep_recall(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 24))
    data = base[rng.integers(0, 40, 6000)] * rng.uniform(0.5, 2, (6000, 1)) + rng.normal(size=(6000, 24)) * 0.5
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = results(nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, list_size=100, block_rows=64))
    assert recall(got, brute_force(rows, lambda i: i % 20 == 0, 10)) >= 0.9


def test_hundreds_of_lists_keep_recall_on_unit_vectors(spark):
    data = np.random.default_rng(5).normal(size=(24_000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(data / np.sqrt((data**2).sum(axis=1))[:, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = results(nearest_neighbours(df, F.col("vec_id") % 400 == 0, list_size=40))
    assert recall(got, brute_force(rows, lambda i: i % 400 == 0, 20)) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(i, [2.0, -1.0 * i]) for i in range(300, 340)]
    rows += [(400, None), (420, [0.0, 0.0]), (440, [nan, 1.0]), (460, [inf, 1.0]), (480, [None, 1.0]), (500, []), (520, [1.0])]
    df = spark.createDataFrame([(*r, 1) for r in [*rows, rows[0]]], "vec_id long, embedding array<double>, class int")
    usable = [r for r in rows if r[0] < 400]
    got = results(nearest_neighbours(df, F.col("vec_id") % 20 == 0))
    assert got == brute_force(usable, lambda i: i % 20 == 0, 20)
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("vec_id = 20"), F.lit(True)).count() == 0


def test_graph_walk_finds_the_nearest_centroids():
    points = np.random.default_rng(1).normal(size=(4000, 8))
    length = float(np.sqrt((points**2).sum(axis=1).max()))
    graph = CentroidGraph.fit(points, 200, length)
    asked = lengthen(points[:300], length)
    pool, far = graph.search(asked, 32)
    exact = np.sqrt(((asked[:, None] - graph.centroids) ** 2).sum(axis=2))
    assert (far[:, 0] <= exact.min(axis=1) + 1e-9).mean() > 0.97
    assert all(len(set(p[np.isfinite(f)])) == np.isfinite(f).sum() for p, f in zip(pool, far))


def test_queries_walk_the_graph_and_read_a_falling_share_of_lists(monkeypatch):
    data = np.random.default_rng(5).normal(size=(12_000, 64))
    data /= np.sqrt((data**2).sum(axis=1))[:, None]
    shares = []
    for lists in (75, 300, 600):
        graph, widths = CentroidGraph.fit(data, lists, 1.0, rounds=3), []
        walk = graph.search
        monkeypatch.setattr(graph, "search", lambda points, beam: (widths.append(beam), walk(points, beam))[1])
        read = graph.lists_for_query(data[:200], 1.35, int(5 * lists**0.5))
        assert widths == [int(5 * lists**0.5)]
        shares.append(np.mean([len(r) for r in read]) / len(graph.centroids))
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.25
