"""Reading the corpus tables and keeping intermediates, shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.workspace import hadoop_fs, materialize, run_folder

# Estimated bytes up to which a measured table is broadcast to every task.
BROADCAST_BYTES = 48 * 1024 * 1024


class Run:
    """One run's folder in the shared checkpoint location, for tables that several steps read."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, run_folder(spark, job)
        self._saved = 0
        self._tables: dict[str, list[str]] = {}

    def path(self, name: str) -> str:
        self._saved += 1
        return f"{self.folder}/{self._saved:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, so no later step or lost executor recomputes it."""
        path = self.path(name)
        saved = materialize(df, path)
        self._tables.setdefault(name, []).append(path)
        return saved

    def drop(self, *names: str) -> None:
        """Remove the tables that this run saved under these names; nothing still to be computed may read them."""
        for path in [p for name in names for p in self._tables.pop(name, [])]:
            fs, hpath = hadoop_fs(self.spark, path)
            fs.delete(hpath, True)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast only when a count shows that ``df`` is small; else Spark joins by shuffle.

    ``df`` should be a saved table, whose count is read from the file footers.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_id_order(docs: DataFrame, partition_bytes: int) -> DataFrame:
    """``(doc_id, text, part)`` range-partitioned and sorted by doc_id, in parts of about ``partition_bytes``.

    A null text becomes the empty one; null doc_ids come first, rows of equal doc_id follow by text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # Spark places the bounds by a sample of these columns on its driver, so only the beginnings of texts are among them.
    dealt = docs.repartitionByRange(size // partition_bytes + 1, "doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
    return dealt.withColumn("part", F.spark_partition_id())
