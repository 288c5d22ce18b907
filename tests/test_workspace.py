"""Run folders live under the session's checkpoint location and are never reused or overwritten."""

from __future__ import annotations

import time

import pytest

from heldout.workspace import SHUFFLE_CLEANUP, checkpoint_root, materialize, run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_location(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_materialize_never_overwrites(spark):
    path = f"{run_folder(spark, 'materialize')}/table"
    df = spark.range(3)
    assert sorted(r.id for r in materialize(df, path).collect()) == [0, 1, 2]
    with pytest.raises(Exception):
        materialize(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_materialize_leaves_no_shuffle_files_and_the_session_as_it_was(spark):
    def shuffle_files() -> int:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return blocks.mkString(" ").count("shuffle_")

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = materialize(spark.range(1000).repartition(7, "id"), f"{run_folder(spark, 'materialize')}/table")
    deadline = time.monotonic() + 20  # Spark removes them in the background
    while shuffle_files() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert table.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
