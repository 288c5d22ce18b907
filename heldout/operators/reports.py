"""Reports over corpus deliveries, stage tables and finished models.

All are aggregations that Spark pre-aggregates inside each map task, so their
shuffles carry a few rows per key and task whatever the skew of the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions.layouts import gram_pair_line, line_bytes, stats_line
from heldout.operators.estimation import checked_broadcast
from heldout.workspace import materialize

GRAM = ["w1", "w2", "w3"]


def _volume(stage: str, lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(line_bytes(F.col(line_col))), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def stage_volume_report(counts: DataFrame, stats: DataFrame, n: int, class_rows: int | None = None) -> DataFrame:
    """Rows and UTF-8 bytes of each stage in its text layout: counts, stats, joined, pooled, total.

    The counts, joined (two lines per trigram) and pooled layouts are measured in
    one pass over the counts joined map-side to the broadcast class table, without
    writing any of them. The figures depend only on the tables, not on the plan.
    """
    spark = counts.sparkSession
    words = [F.col(w) for w in GRAM]
    s0 = checked_broadcast(
        stats.where(F.col("fold") == 0).select(F.col("r").alias("r0"), F.col("n_r").alias("_n0"), F.col("t_r").alias("_t0")),
        rows=class_rows,
    )
    s1 = checked_broadcast(
        stats.where(F.col("fold") == 1).select(F.col("r").alias("r1"), F.col("n_r").alias("_n1"), F.col("t_r").alias("_t1")),
        rows=class_rows,
    )
    per_gram = counts.join(s0, "r0").join(s1, "r1")
    sizes = per_gram.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(line_bytes(gram_pair_line(*words, F.col("r0"), F.col("r1")))).alias("_counts"),
        F.sum(
            line_bytes(gram_pair_line(*words, F.col("_n0"), F.col("_t0")))
            + line_bytes(gram_pair_line(*words, F.col("_n1"), F.col("_t1")))
        ).alias("_joined"),
        F.sum(
            line_bytes(gram_pair_line(*words, F.col("_n0") + F.col("_n1"), F.col("_t0") + F.col("_t1")))
        ).alias("_pooled"),
    )
    per_trigram = sizes.select(
        F.expr(
            "stack(3, 'counts', _rows, _counts, 'joined', 2 * _rows, _joined, 'pooled', _rows, _pooled)"
            " AS (stage, n_rows, n_bytes)"
        )
    )
    s = _volume("stats", stats.select(stats_line(F.col("fold"), F.col("r"), F.col("n_r"), F.col("t_r")).alias("line")))
    t = _volume("total", spark.createDataFrame([(str(int(n)),)], "line string"))
    stacked = reduce(lambda a, b: a.unionByName(b), [per_trigram, s, t])
    return stacked.select(
        "stage",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def one_row(spark, values: dict, schema: str) -> DataFrame:
    """A one-row table from scalars that Spark aggregations produced."""
    return spark.createDataFrame([tuple(values[c.split()[0]] for c in schema.split(", "))], schema)


INVARIANTS_SCHEMA = (
    "n bigint, sum_r0 bigint, sum_r1 bigint, sum_t_r bigint, n_trigrams bigint, n_classes bigint, "
    "n_pairs bigint, prob_min double, prob_max double, prob_sum double"
)


def model_invariants(counts: DataFrame, stats: DataFrame, model: DataFrame, n: int) -> DataFrame:
    """One row of totals that must agree in a finished build.

    Laws: ``sum_r0 + sum_r1 = sum_t_r = n``, the n_r of each fold add up to
    ``n_trigrams``, and with positive counts ``0 < prob <= 0.5``. Each figure is one
    global aggregation (partial sums per task, one final row); distinct word pairs
    are counted after a pre-aggregated grouping by pair.
    """
    c = counts.agg(
        F.coalesce(F.sum("r0"), F.lit(0)).cast("bigint").alias("sum_r0"),
        F.coalesce(F.sum("r1"), F.lit(0)).cast("bigint").alias("sum_r1"),
        F.count(F.lit(1)).alias("n_trigrams"),
    ).first()
    s = stats.agg(
        F.coalesce(F.sum("t_r"), F.lit(0)).cast("bigint").alias("sum_t_r"), F.count(F.lit(1)).alias("n_classes")
    ).first()
    pairs = model.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("_n")).count()
    m = model.agg(F.min("prob").alias("prob_min"), F.max("prob").alias("prob_max"), F.sum("prob").alias("prob_sum")).first()
    values = {"n": int(n), "n_pairs": pairs, **c.asDict(), **s.asDict(), **m.asDict()}
    return one_row(counts.sparkSession, values, INVARIANTS_SCHEMA)


def approx_distinct_trigrams(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct trigrams and word pairs, in one pass.

    Each task keeps a fixed-size sketch per estimate and the sketches merge, so
    memory does not grow with the corpus. ``rsd`` 0.01 gives a standard error of 1%.
    """
    return records.agg(
        F.approx_count_distinct(F.struct(*GRAM), rsd).cast("double").alias("trigrams_est"),
        F.approx_count_distinct(F.struct("w1", "w2"), rsd).cast("double").alias("pairs_est"),
    )


def repeated_deliveries(lines: DataFrame, work: str) -> DataFrame:
    """Shards delivered more than once, and whether all deliveries hold the same records.

    A delivery is a distinct (shard, landed_at). The deliveries of a shard agree exactly when all of them
    hold each of its (seq_key, line) pairs. Only lines of shards delivered again are compared, in one shuffle.
    """
    deliveries = lines.select("shard", "landed_at").distinct().groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    deliveries = materialize(deliveries.where(F.col("n_deliveries") >= 2), f"{work}/repeated_shards")
    again = lines.join(checked_broadcast(deliveries.select("shard", "n_deliveries")), "shard")
    held_by = F.size(F.collect_set(F.struct("landed_at")))
    records = again.groupBy("shard", "n_deliveries", "seq_key", "line").agg(held_by.alias("held_by"))
    agreement = records.groupBy("shard").agg(F.bool_and(F.col("held_by") == F.col("n_deliveries")).alias("same_records"))
    return deliveries.join(agreement, "shard")
