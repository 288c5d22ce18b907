"""Where jobs keep what they write: stage tables, side files, materialised intermediates.

Every job run gets a fresh folder under the session's checkpoint location, which
on a cluster must be a shared file system (HDFS, S3, ...). The location is read from
the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``). Only a
local-mode session without one gets a private temporary folder, so that tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Row count and estimated size up to which a side computed at run time is
# broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
# Whether Spark removes an action's shuffle files at its end; versions before 4.1 ignore it.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="heldout-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's stage tables")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/heldout-runs/{job}-{uuid.uuid4().hex[:16]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Spark settings for the queries run inside the block; afterwards they are as before."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back: cuts lineage and fixes its rows.

    Used where one intermediate feeds several later steps, so it is computed once and
    a lost executor never forces its recomputation from the raw input. Its shuffle files
    go once it is written, so a long job's disk holds those of one step at a time.
    """
    spark = df.sparkSession
    with settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    A small table can sit in a single Parquet row group and thus in one task; a step
    that explodes each row (documents into trigram positions) would then run on one
    core. A large input already arrives in at least as many splits as there are
    cores and is left as it is, so no shuffle is added at scale. ``df`` should be a
    scan (with filters or projections), whose partitions are known from the file
    listing without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < cores:
        return df.repartition(cores)
    return df
