"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

Vectors are kept in posting lists around centroids that are fitted to hold similar numbers of
vectors. A vector near a border is listed under several centroids. A query finds its centroids
by walking an in-memory neighbour graph and reads the lists whose distance is within a ratio of the
nearest one's. The width of the walk grows with the square root of the number of lists, so the share
of lists that a query reads falls as a table grows. Inner products become distances through one more
dimension that gives all vectors the same length.

Equal vectors are searched once, whatever their number, and lists and their queries are dealt
out in blocks, so neither a frequent vector nor a crowded list meets a task whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, read_table


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest others, and searched by walking the links."""

    centroids: np.ndarray
    links: np.ndarray
    length: float  # length that the extra dimension gives to every vector

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, length: float, degree: int = 16, rounds: int = 10, seed: int = 3) -> CentroidGraph:
        """Balanced k-means: the more a list holds, the farther it seems in the next round."""
        rng = np.random.default_rng(seed)
        points = lengthen(sample, length)
        lists = max(1, min(lists, len(points)))
        centroids = points[rng.choice(len(points), lists, replace=False)]
        weight = np.zeros(lists)
        for _ in range(rounds):
            far = _distances(points, centroids)
            near = np.argmin(far + weight * far.mean(), axis=1)
            held = np.bincount(near, minlength=lists)
            weight += 0.02 * (held * lists / len(points) - 1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, points)
            # All points have one length, and so have centroids: a list's distance then follows its direction alone.
            size = np.sqrt((sums**2).sum(axis=1))[:, None]
            centroids = np.where(size > 0, sums * (length / np.maximum(size, 1e-300)), centroids)
        held = np.bincount(np.argmin(_distances(points, centroids), axis=1), minlength=lists)
        centroids = centroids[held > 0]
        lists = len(centroids)
        apart = _distances(centroids, centroids)
        nearest = np.argsort(apart, axis=1, kind="stable")[:, 1 : degree + 1]
        ring = (np.arange(lists)[:, None] + 1) % lists  # keeps every centroid reachable
        return cls(centroids, np.concatenate([nearest, ring], axis=1), length)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``beam`` centroids that the walk finds for each point, nearest first, and their distances."""
        n, k = len(points), len(self.centroids)
        beam, rows = min(beam, k), np.arange(n)
        seen = np.zeros((n, k), dtype=bool)
        seen[:, 0] = True
        pool = np.zeros((n, beam), dtype=np.int64)
        far = np.full((n, beam), np.inf)
        far[:, 0] = _distances(points, self.centroids[:1])[:, 0]
        done = ~np.isfinite(far)
        while not done.all():
            at = np.argmin(np.where(done, np.inf, far), axis=1)
            busy = ~done[rows, at]
            done[rows, at] = True
            found = self.links[pool[rows, at]]
            new = ~seen[rows[:, None], found] & busy[:, None]
            r, c = np.nonzero(new)
            there = np.full(found.shape, np.inf)
            there[r, c] = np.sqrt(((points[r] - self.centroids[found[r, c]]) ** 2).sum(axis=1))
            first = np.zeros_like(new)  # the ring may repeat a neighbour
            first[r, c] = True
            repeated = (found[:, :-1] == found[:, -1:]).any(axis=1)
            there[repeated, -1] = np.inf
            seen[r, found[r, c]] = True
            pool, far = np.concatenate([pool, found], axis=1), np.concatenate([far, there], axis=1)
            done = np.concatenate([done, ~np.isfinite(there)], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            pool, far, done = (np.take_along_axis(x, best, axis=1) for x in (pool, far, done))
        return pool, far

    def lists_for_query(self, vectors: np.ndarray, ratio: float, beam: int) -> list[list[int]]:
        """The lists to read: those within ``ratio`` times the nearest distance that a walk ``beam`` wide finds."""
        pool, far = self.search(lengthen(vectors, self.length, query=True), beam)
        return [p[d <= ratio * d[0]].tolist() for p, d in zip(pool, far)]

    def lists_to_join(self, vectors: np.ndarray, ratio: float, copies: int) -> list[list[int]]:
        """The lists that hold a vector: its nearest and, near a border, up to ``copies`` within ``ratio`` times that distance."""
        far = _distances(lengthen(vectors, self.length), self.centroids)
        pool = np.argsort(far, axis=1, kind="stable")[:, :copies]
        far = np.take_along_axis(far, pool, axis=1)
        return [p[d <= ratio * d[0] + 1e-12].tolist() for p, d in zip(pool, far)]


def lengthen(vectors: np.ndarray, length: float, query: bool = False) -> np.ndarray:
    """Add the dimension that turns the largest inner product into the smallest distance."""
    norms = (vectors**2).sum(axis=1)
    if query:  # only a query's direction matters
        return np.column_stack([vectors * (length / np.sqrt(norms))[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - norms, 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` with v in doubles: none null, zero, or holding a null or non-finite component.

    Of vectors of several lengths only those of the commonest length take part.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.select(F.col("vec_id").cast("long"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )
    common = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("v") == (common["n"] if common else 0))


HITS = "array<struct<score:double,class:bigint>>"


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, list_size: int = 1024, most_lists: int = 4096, copies: int = 4, copy_ratio: float = 1.25, width: float = 5, read_ratio: float = 1.35, block_rows: int = 8192
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that the condition ``is_query`` selects.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored, unusable vectors take no part, and
    rows repeated in full count once. Centroids are fitted on the ``32 * lists`` vectors of smallest hash; every
    vector is listed, under up to ``copies`` of its nearest centroids. A query reads up to ``width`` times the square
    root of the number of lists. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    spark, run = vectors.sparkSession, Run(vectors.sparkSession, "neighbours")
    rows = run.save(usable_vectors(vectors).distinct().withColumn("h", F.xxhash64("v")), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest: ties go to smaller ids.
    few = rows.withColumn("r", F.expr("row_number() over (partition by h, v order by vec_id)")).where(F.col("r") <= k + 1)
    classes = few.groupBy("h", "v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("class", F.col("ids")[0])
    classes = run.save(classes, "classes")
    total = classes.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = run.save(rows.where(is_query).join(classes.select("h", "v", "class"), ["h", "v"]).select("vec_id", "class"), "queries")
    lists = min(most_lists, -(-total // list_size))
    sample = np.array([r.v for r in classes.orderBy("h", "class").select("v").limit(32 * lists if lists > 32 else 1024).collect()])
    length = float(np.sqrt(classes.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()[0]))
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(sample, lists, length))

    beam = int(np.ceil(width * np.sqrt(lists)))

    def listed(df: DataFrame, query: bool) -> DataFrame:
        def find(batches):
            for b in batches:
                for part in (b.slice(i, 1024) for i in range(0, b.num_rows, 1024)):
                    own = _matrix(part.column(1))
                    found = graph.value.lists_for_query(own, read_ratio, beam) if query else graph.value.lists_to_join(own, copy_ratio, copies)
                    yield pa.record_batch([part.column(0), part.column(1), pa.array(found, pa.list_(pa.int64()))], names=["class", "v", "lists"])

        placed = df.select("class", "v").mapInArrow(find, "class long, v array<double>, lists array<long>")
        return placed.select("class", "v", F.explode("lists").alias("list"))

    posted = run.save(listed(classes, query=False), "lists")
    wanted = run.save(listed(classes.join(asked.select("class").distinct(), "class", "left_semi"), query=True), "wanted")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    sizes = F.broadcast(blocks(posted, "list_blocks").join(blocks(wanted, "query_blocks"), "list"))  # a row for each list
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    posted = posted.join(sizes, "list").select("list", own("list_blocks").alias("lb"), every("query_blocks").alias("qb"), "class", "v")
    wanted = wanted.join(sizes, "list").select("list", every("list_blocks").alias("lb"), own("query_blocks").alias("qb"), "class", "v")

    def score(queries: pa.Table, stored: pa.Table) -> pa.Table:
        q, v, ids = _matrix(queries["v"]), _matrix(stored["v"]), stored["class"].to_numpy()
        hits = []
        if len(q) and len(v):
            order = np.argsort(ids, kind="stable")
            v, ids = v[order], ids[order]
            for part in (q[i : i + 256] for i in range(0, len(q), 256)):
                rough = part @ v.T
                # Products may differ in their last bits by block; take ties in full before the exact scores decide.
                floor = np.partition(rough, -min(k + 1, len(v)), axis=1)[:, -min(k + 1, len(v))]
                for own_q, r, least in zip(part, rough, floor):
                    near = np.flatnonzero(r >= least - 1e-9 * abs(least) - 1e-300)
                    exact = (v[near] * own_q).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[: k + 1]
                    hits.append([{"score": s, "class": c} for s, c in zip(exact[best].tolist(), ids[near[best]].tolist())])
        kind = pa.list_(pa.struct([("score", pa.float64()), ("class", pa.int64())]))
        return pa.table({"query": queries["class"] if hits else pa.array([], pa.int64()), "hits": pa.array(hits, kind)})

    by = ["list", "lb", "qb"]
    found = wanted.groupBy(*by).cogroup(posted.groupBy(*by)).applyInArrow(score, f"query long, hits {HITS}")
    # At most one entry of k + 1 hits for each list that a query reads.
    merged = found.groupBy("query").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    nearest_first = F.sort_array(F.transform("hits", lambda h: F.struct((-h["score"]).alias("s"), h["class"].alias("c"))))
    merged = merged.select("query", nearest_first.alias("hits"))
    # A vector found in several lists stands there as often, one after the other.
    once = F.filter("hits", lambda h, i: (i == 0) | (h["c"] != F.get("hits", i - 1)["c"]))
    best = merged.select("query", F.explode(F.slice(once, 1, k + 1)).alias("hit")).select("query", "hit.s", F.col("hit.c").alias("class"))
    members = best.join(classes.select("class", "ids"), "class").select("query", "s", "ids")
    pairs = asked.select(F.col("vec_id").alias("query_id"), F.col("class").alias("query")).join(members, "query")
    pairs = pairs.select("query_id", "s", F.explode("ids").alias("vec_id")).where("query_id <> vec_id")
    ranked = pairs.withColumn("rank", F.expr("row_number() over (partition by query_id order by s, vec_id)")).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", (-F.col("s")).alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
