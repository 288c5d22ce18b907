"""Two-fold deleted estimation over per-trigram fold counts.

For fold f and count r, ``n_r(f, r)`` is the number of trigrams whose count in f is
r and ``t_r(f, r)`` their summed count in the other fold. A trigram with counts
(r0, r1) pools ``n_sum = n_r(0, r0) + n_r(1, r1)`` and ``t_sum = t_r(0, r0) + t_r(1, r1)``
and scores ``prob = t_sum / (N * n_sum)``.

The class table is tiny next to the counts (a fold with non-negative counts has at
most sqrt(2N) + 1 classes), while about nine in ten trigrams fall on the classes
r = 0 and r = 1. A shuffle join on (fold, r) would send those to a handful of
reducers, so the class table is broadcast after its row count has been checked;
beyond the limit Spark's sort-merge join with adaptive skew splitting takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.workspace import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT

GRAM = ["w1", "w2", "w3"]


def unpivot_folds(counts: DataFrame) -> DataFrame:
    """Two rows per trigram: (fold 0, r0, r1) and (fold 1, r1, r0), zeros included."""
    return counts.select(
        *GRAM, F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)")
    )


def frequency_class_stats(by_fold: DataFrame) -> DataFrame:
    """Per (fold, r): ``n_r`` trigrams and ``t_r`` their summed count in the other fold."""
    return by_fold.groupBy("fold", "r").agg(
        F.count(F.lit(1)).alias("n_r"), F.sum("r_other").cast("bigint").alias("t_r")
    )


def class_stats(counts: DataFrame) -> DataFrame:
    """Class statistics straight from a counts table."""
    return frequency_class_stats(unpivot_folds(counts))


def count_patterns(counts: DataFrame) -> DataFrame:
    """Number of trigrams per count pattern (r0, r1): a small table that determines
    the class statistics and every score."""
    return counts.groupBy("r0", "r1").agg(F.count(F.lit(1)).alias("n_trigrams"))


def class_stats_from_patterns(patterns: DataFrame) -> DataFrame:
    """Class statistics from count patterns: n_r(f, r) adds the trigrams of the
    patterns whose fold-f count is r, t_r(f, r) their other-fold counts."""
    by_fold = patterns.select(
        F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)"), "n_trigrams"
    )
    return by_fold.groupBy("fold", "r").agg(
        F.sum("n_trigrams").cast("bigint").alias("n_r"),
        F.sum(F.col("n_trigrams") * F.col("r_other")).cast("bigint").alias("t_r"),
    )


def class_summary(stats: DataFrame) -> tuple[int, int]:
    """N and the larger fold's number of classes, from one pass over the class table."""
    rows = stats.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.sum("t_r").alias("t")).collect()
    n = sum(int(r["t"] or 0) for r in rows)
    return n, max((int(r["rows"]) for r in rows), default=0)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a written table: its size on disk)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``limit`` rows and at most
    ``BROADCAST_BYTE_LIMIT`` estimated bytes, else unchanged (Spark then plans a
    shuffle join, with adaptive skew splitting).

    ``rows`` is the row count when already known; otherwise ``small`` is counted, so
    it should be materialised (a written table) to make that cheap.
    """
    if estimated_bytes(small) > BROADCAST_BYTE_LIMIT:
        return small
    size = small.count() if rows is None else rows
    return F.broadcast(small) if size <= limit else small


def join_class_stats(by_fold: DataFrame, stats: DataFrame) -> DataFrame:
    """Each (trigram, fold) row with the n_r and t_r of its class; many-to-one on (fold, r)."""
    side = checked_broadcast(stats.select("fold", "r", "n_r", "t_r"))
    return by_fold.join(side, ["fold", "r"], "inner").select(*GRAM, "fold", "n_r", "t_r")


def pool_fold_stats(joined: DataFrame) -> DataFrame:
    """Sum each trigram's two class rows into ``n_sum`` and ``t_sum``; equal rows both count."""
    return joined.groupBy(*GRAM).agg(
        F.sum("n_r").cast("bigint").alias("n_sum"), F.sum("t_r").cast("bigint").alias("t_sum")
    )


def pool_counts(
    counts: DataFrame, stats: DataFrame, keep: list[str] | None = None, class_rows: int | None = None
) -> DataFrame:
    """Pooled statistics straight from counts, without unpivoting or regrouping.

    Joins each trigram to fold 0's class of r0 and fold 1's class of r1 and adds the
    two: the same numbers as join + pool, but map-side only (two broadcast hash
    joins), saving a full shuffle of twice the counts. ``class_rows`` is the larger
    fold's class count when known (see ``class_summary``).
    """
    s0 = checked_broadcast(
        stats.where(F.col("fold") == 0).select(F.col("r").alias("r0"), F.col("n_r").alias("_n0"), F.col("t_r").alias("_t0")),
        rows=class_rows,
    )
    s1 = checked_broadcast(
        stats.where(F.col("fold") == 1).select(F.col("r").alias("r1"), F.col("n_r").alias("_n1"), F.col("t_r").alias("_t1")),
        rows=class_rows,
    )
    extra = list(keep or [])
    return (
        counts.join(s0, "r0", "inner")
        .join(s1, "r1", "inner")
        .select(
            *GRAM,
            *extra,
            (F.col("_n0") + F.col("_n1")).alias("n_sum"),
            (F.col("_t0") + F.col("_t1")).alias("t_sum"),
        )
    )


def attach_corpus_total(pooled: DataFrame, total: DataFrame | int) -> DataFrame:
    """Give every pooled row the corpus total as column ``n``.

    ``total`` is either the number itself or a one-row table ``n``, whose single
    value is read once and attached as a constant (it never shuffles the pooled rows).
    """
    if isinstance(total, DataFrame):
        row = total.select(F.col("n").cast("bigint").alias("n")).first()
        total = 0 if row is None or row["n"] is None else row["n"]
    return pooled.withColumn("n", F.lit(int(total)).cast("bigint"))


def score_expr(n, n_sum, t_sum):
    """``t_sum / (n * n_sum)`` in double precision, the product formed first; null on 0."""
    return F.try_divide(t_sum.cast("double"), n.cast("double") * n_sum.cast("double"))


def score_trigrams(pooled_with_n: DataFrame) -> DataFrame:
    """Score each pooled trigram: ``prob = t_sum / (N * n_sum)``."""
    return pooled_with_n.select(
        *GRAM, score_expr(F.col("n"), F.col("n_sum"), F.col("t_sum")).alias("prob")
    )


def score_counts(counts: DataFrame, stats: DataFrame, n: int, class_rows: int | None = None) -> DataFrame:
    """The model (w1, w2, w3, prob) from counts, their class table and N."""
    pooled = pool_counts(counts, stats, class_rows=class_rows)
    return score_trigrams(attach_corpus_total(pooled, n))


def class_scores(counts: DataFrame, stats: DataFrame, n: int) -> DataFrame:
    """One row per distinct (r0, r1): how many trigrams share it and their common score.

    Grouping by the count pattern first (partial aggregation, a handful of keys)
    means the score is computed once per pattern, not once per trigram.
    """
    return pattern_scores(count_patterns(counts), stats, n)


def pattern_scores(patterns: DataFrame, stats: DataFrame, n: int) -> DataFrame:
    """Pooled statistics and score of each count pattern (r0, r1, n_trigrams)."""
    s0 = checked_broadcast(
        stats.where(F.col("fold") == 0).select(F.col("r").alias("r0"), F.col("n_r").alias("_n0"), F.col("t_r").alias("_t0"))
    )
    s1 = checked_broadcast(
        stats.where(F.col("fold") == 1).select(F.col("r").alias("r1"), F.col("n_r").alias("_n1"), F.col("t_r").alias("_t1"))
    )
    pooled = patterns.join(s0, "r0").join(s1, "r1").select(
        "r0",
        "r1",
        "n_trigrams",
        (F.col("_n0") + F.col("_n1")).alias("n_sum"),
        (F.col("_t0") + F.col("_t1")).alias("t_sum"),
    )
    return pooled.withColumn("prob", score_expr(F.lit(int(n)), F.col("n_sum"), F.col("t_sum")))


def patterns_over_time(before: DataFrame, added: DataFrame, steps: int) -> DataFrame:
    """Trigrams per count pattern after each of so many ``steps``, as ``step, r0, r1, n_trigrams``.

    ``before`` are the counts at the start, ``added (step, w1, w2, w3, r0, r1)`` what each step, from 0, adds to them.
    A trigram changes its pattern only in steps that hold it, so the work follows the rows added, not steps times trigrams.
    """
    of_trigram = Window.partitionBy(*GRAM).orderBy("step")
    both = before.select(*GRAM, F.lit(-1).alias("step"), "r0", "r1").unionByName(added.select(*GRAM, "step", "r0", "r1"))
    spans = both.select(
        F.sum("r0").over(of_trigram).alias("r0"),
        F.sum("r1").over(of_trigram).alias("r1"),
        F.greatest("step", F.lit(0)).alias("since"),
        F.coalesce(F.lead("step").over(of_trigram), F.lit(int(steps))).alias("until"),
    )
    changes = spans.select("r0", "r1", F.expr("stack(2, since, 1L, until, -1L) AS (step, change)"))
    changes = changes.groupBy("r0", "r1", "step").agg(F.sum("change").alias("change"))
    of_pattern = Window.partitionBy("r0", "r1").orderBy("step")
    runs = changes.select(
        "r0",
        "r1",
        "step",
        (F.coalesce(F.lead("step").over(of_pattern), F.lit(int(steps))) - 1).alias("last"),
        F.sum("change").over(of_pattern).alias("n_trigrams"),
    )
    return runs.where("n_trigrams > 0").select(F.explode(F.sequence("step", "last")).alias("step"), "r0", "r1", "n_trigrams")


def scores_over_time(patterns: DataFrame) -> DataFrame:
    """Pooled statistics, score and N (``n``) of every count pattern after each step (see ``patterns_over_time``).

    The patterns of a class, those with its count in its fold, add up to its statistics, so no class table or N
    is needed first. A class has at most as many patterns as the other fold has classes.
    """
    trigrams = F.col("n_trigrams")
    n = patterns.groupBy("step").agg(F.sum(trigrams * (F.col("r0") + F.col("r1"))).cast("bigint").alias("n"))
    class0, class1 = Window.partitionBy("step", "r0"), Window.partitionBy("step", "r1")
    pooled = patterns.withColumns({"_n0": F.sum(trigrams).over(class0), "_t0": F.sum(trigrams * F.col("r1")).over(class0)})
    pooled = pooled.withColumns({"_n1": F.sum(trigrams).over(class1), "_t1": F.sum(trigrams * F.col("r0")).over(class1)})
    pooled = pooled.withColumns({"n_sum": F.col("_n0") + F.col("_n1"), "t_sum": F.col("_t0") + F.col("_t1")})
    prob = score_expr(F.col("n"), F.col("n_sum"), F.col("t_sum")).alias("prob")
    return pooled.join(n, "step").select("step", "r0", "r1", "n_trigrams", "n_sum", "t_sum", prob, "n")
