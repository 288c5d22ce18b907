"""Shards of balanced bytes, tokens and rows, by vector bin packing.

Equal texts form a group and stay in one shard. Each group is a vector of its shares of
all bytes, tokens and rows, and goes to the shard where the dot product of that vector
with the shard's residual capacity is highest, among those with room for its bytes. The few groups that are large beside a
shard are placed first; the many small ones are placed in parallel, each task filling
its part of the capacity that is left, largest groups first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, read_table

LOADS = ["bytes", "tokens", "rows"]


def place_groups(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Shard of each group: the highest dot product of its load with the residual capacity.

    ``loads`` (groups x 3) and ``residual`` (shards x 3, reduced in place) are shares of the
    whole, bytes first. Only shards with room for the group's bytes are eligible; if there
    is none, the one with most room is. Groups of more bytes go first, so the last ones
    fill small gaps and bytes end nearly equal.
    """
    shard = np.zeros(len(loads), dtype=np.int64)
    for g in np.argsort(-loads[:, 0], kind="stable"):
        room = residual[:, 0]
        fits = room >= loads[g, 0]
        s = int(np.argmax(np.where(fits, residual @ loads[g], -np.inf) if fits.any() else room))
        shard[g] = s
        residual[s] -= loads[g]
    return shard


def assign_shards(docs: DataFrame, shards: int = 24, split_share: float = 0.5, large_share: float = 0.001, groups_per_task: int = 4096) -> DataFrame:
    """Put every row of ``docs (doc_id, text)`` into one of ``shards`` balanced shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot``, the
    row's gapless number in its shard. A null text has no bytes and groups with the empty
    text. A group of equal texts is split only where it exceeds ``split_share`` of a shard in
    bytes, tokens or rows, into parts below that, by doc_id. Groups above ``large_share`` of a
    shard, at most ``3 * shards / large_share`` of them, are placed together on Spark's driver.
    """
    run = Run(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"),
    )
    rows = run.save(sized.withColumn("salt", F.xxhash64("doc_id")), "rows")
    key = ["text_hash", "text_crc32", "size"]

    def loads(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.sum("size").alias("bytes"), F.sum("words").alias("tokens"), F.count("*").alias("rows"))

    total = np.array(loads(rows).select(*LOADS).first(), dtype=float) if rows.head(1) else np.ones(3)
    share = F.greatest(*[F.col(c) * float(shards / t) for c, t in zip(LOADS, total)])  # 1: a whole shard
    # Fewer than 3 * shards / split_share groups can exceed that share.
    hot = loads(rows, *key).select(*key, F.ceil(share / split_share).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(F.broadcast(hot), key, "left").withColumn("part", F.coalesce(F.pmod("salt", "parts"), F.lit(0)))
    key = [*key, "part"]
    groups = run.save(loads(rows, *key).withColumn("share", share), "groups")

    residual = np.full((shards, 3), 1 / shards)
    large = groups.where(F.col("share") > large_share).orderBy(*key).toPandas()
    large["shard"] = place_groups(large[LOADS].to_numpy(float) / total, residual)
    columns = [*key, "shard"]
    schema = "text_hash long, text_crc32 long, size long, part long, shard long"
    placed = docs.sparkSession.createDataFrame(large[columns].astype("int64"), schema) if len(large) else None

    small = groups.where(F.col("share") <= large_share)
    tasks = small.count() // groups_per_task + 1
    small = small.withColumn("task", F.pmod(F.xxhash64("text_hash"), F.lit(tasks)))
    left = np.maximum(residual, 0)
    left /= np.maximum(left.sum(axis=0), 1e-300)

    def fill(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(key)
        shares = own[LOADS].to_numpy(float) / total
        return own.assign(shard=place_groups(shares, left * shares.sum(axis=0)))[columns].astype("int64")

    filled = small.groupBy("task").applyInPandas(fill, schema)
    placed = filled if placed is None else filled.unionByName(placed)
    rows = run.save(rows.join(placed, key).select("doc_id", "size", "text_crc32", "salt", "shard"), "placed")
    return _with_slots(rows, shards)


def _with_slots(rows: DataFrame, shards: int, rows_per_cell: int = 1_000_000) -> DataFrame:
    """Number the rows of each shard from 0, cell by cell, so that no task sorts a whole shard.

    Each shard has about ``rows_per_cell`` rows in a cell; the driver gets one number for each of these.
    """
    cells = rows.count() // (shards * rows_per_cell) + 1
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("salt"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").count().toPandas().sort_values(["shard", "cell"])
    counts["before"] = counts.groupby("shard")["count"].cumsum() - counts["count"]
    if counts.empty:
        return rows.select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.lit(0).cast("long").alias("slot"))
    before = rows.sparkSession.createDataFrame(counts[["shard", "cell", "before"]].astype("int64"))
    return rows.join(F.broadcast(before), ["shard", "cell"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int"),
        (F.col("before") + F.expr("row_number() over (partition by shard, cell order by doc_id, text_crc32, size)") - 1).alias("slot"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
