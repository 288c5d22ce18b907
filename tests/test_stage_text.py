"""Stage tables survive a trip through their text layouts; the model export is one sorted file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from heldout.operators import ranking
from heldout.sources import stage_text
from heldout.workspace import run_folder

COUNTS = [("א", "ב", "ג", 3, 4), ("א", "", "ג", 0, 2), ("", "ב", "ת", 5, 0), ("ab", "c", "d", 1, 1)]
STATS = [(0, 0, 2, 3), (0, 1, 3, 2), (1, -5, 1, 7), (1, 12345678901, 1, 0)]
MODEL = [("א", "ב", "ג", 0.14035087719298245), ("א", "ב", "ד", 1.25e-05), ("", "ב", "ת", None), ("א", "ב", "ה", 1.25e-05)]


@pytest.fixture()
def folder(spark):
    return run_folder(spark, "stage-text")


def test_counts_round_trip(spark, folder):
    counts = spark.createDataFrame(COUNTS, "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    stage_text.write_counts_text(counts, f"{folder}/counts")
    back = stage_text.read_counts_text(spark, f"{folder}/counts")
    assert sorted(tuple(r) for r in back.collect()) == sorted(COUNTS)
    lines = {r.line for r in stage_text.read_lines(spark, f"{folder}/counts").collect()}
    assert "א ב ג\t3 4" in lines and "א  ג\t0 2" in lines


def test_stats_round_trip(spark, folder):
    stats = spark.createDataFrame(STATS, "fold int, r bigint, n_r bigint, t_r bigint")
    stage_text.write_stats_text(stats, f"{folder}/stats")
    back = stage_text.read_stats_text(spark, f"{folder}/stats")
    assert sorted(tuple(r) for r in back.collect()) == sorted(STATS)
    assert "N_1_-5\t1 7" in {r.line for r in stage_text.read_lines(spark, f"{folder}/stats").collect()}


def test_joined_and_pooled_round_trip(spark, folder):
    rows = [("א", "ב", "ג", 2, 4), ("א", "ב", "ג", 2, 4), ("", "ב", "ג", 9, 1)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n_r bigint, t_r bigint")
    stage_text.write_joined_text(df, f"{folder}/joined")
    assert sorted(tuple(r) for r in stage_text.read_joined_text(spark, f"{folder}/joined").collect()) == sorted(rows)
    pooled = df.withColumnsRenamed({"n_r": "n_sum", "t_r": "t_sum"})
    stage_text.write_pooled_text(pooled, f"{folder}/pooled")
    assert sorted(tuple(r) for r in stage_text.read_pooled_text(spark, f"{folder}/pooled").collect()) == sorted(rows)


def test_total_file(spark, folder):
    stage_text.write_total_file(spark, 4_000_000_000, f"{folder}/total")
    assert stage_text.read_total_file(spark, f"{folder}/total").first()["n"] == 4_000_000_000
    local = f"{folder}/total".removeprefix("file:")
    if os.path.exists(local):
        with open(local, encoding="utf-8") as f:
            assert f.read() == "4000000000\n"


def test_model_file_is_one_sorted_file(spark, folder):
    model = spark.createDataFrame(MODEL * 50, "w1 string, w2 string, w3 string, prob double").repartition(7)
    path = f"{folder}/model.txt"
    stage_text.write_model_text(model, path)
    local = path.removeprefix("file:")
    if os.path.exists(local):
        assert os.path.isfile(local)
    numbered = stage_text.read_lines_numbered(spark, path, f"{folder}/numbering").orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 201))
    expected = ranking.order_model(model, f"{folder}/order").orderBy("position").collect()
    got = stage_text.read_model_text(spark, path).collect()
    assert sorted((r.w1, r.w2, r.w3, r.prob) for r in got) == sorted((r.w1, r.w2, r.w3, r.prob) for r in expected)
    as_text = [r.line for r in numbered]
    keys = [(line.split("\t")[0].split(" ")) for line in as_text]
    assert keys == [[r.w1, r.w2, r.w3] for r in expected]


def test_parts_become_one_file_in_order(spark, folder):
    lines = spark.range(0, 300, numPartitions=3).selectExpr("cast(id as string) as line")
    stage_text.write_lines(lines, f"{folder}/parts")
    stage_text.concat_parts(spark, f"{folder}/parts", f"{folder}/whole.txt")
    numbered = stage_text.read_lines_numbered(spark, f"{folder}/whole.txt", f"{folder}/numbering-parts").collect()
    assert sorted((r.position, r.line) for r in numbered) == [(i + 1, str(i)) for i in range(300)]


def test_parse_count_lines_sets_aside_malformed(spark):
    # Counts lines made up for the test; all but the first are deliberately malformed.
    lines = [
        ("p", "א ב ג\t3 4"),
        ("p", "א ב ג\t3_4"),
        ("p", "א ב ג\t3"),
        ("p", "א ב ג\t3 4 5"),
        ("p", "א ב ג 3 4"),
        ("p", ""),
        ("p", "א  ג\t3 4"),
        ("p", "א ב ג\t-3 4"),
        ("p", "א ב ג\t3 x"),
        ("p", "א ב ג\t3 99999999999999999999"),
        ("p", "א ב ג\t3 4\t5"),
    ]
    raw = spark.createDataFrame(lines, "path string, line string")
    rows, bad = stage_text.parse_count_lines(raw)
    assert [tuple(r) for r in rows.select("w1", "w2", "w3", "r0", "r1").collect()] == [("א", "ב", "ג", 3, 4)]
    assert bad.count() == len(lines) - 1


def test_union_labels_kinds(spark, folder):
    counts = spark.createDataFrame(COUNTS, "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    stats = spark.createDataFrame(STATS, "fold int, r bigint, n_r bigint, t_r bigint")
    stage_text.write_counts_text(counts, f"{folder}/c")
    stage_text.write_stats_text(stats, f"{folder}/s")
    bag = stage_text.union_stage_tables(spark, [f"{folder}/c", f"{folder}/s"])
    kinds = sorted(r.kind for r in bag.collect())
    assert kinds == ["counts"] * len(COUNTS) + ["stats"] * len(STATS)


@pytest.mark.parametrize("table", ["counts", "stats", "joined", "pooled"])
def test_generic_stage_round_trip(spark, folder, table):
    shapes = {
        "counts": (COUNTS, "w1 string, w2 string, w3 string, r0 bigint, r1 bigint"),
        "stats": (STATS, "fold int, r bigint, n_r bigint, t_r bigint"),
        "joined": (COUNTS, "w1 string, w2 string, w3 string, n_r bigint, t_r bigint"),
        "pooled": (COUNTS, "w1 string, w2 string, w3 string, n_sum bigint, t_sum bigint"),
    }
    rows, schema = shapes[table]
    df = spark.createDataFrame(rows, schema)
    stage_text.write_stage_table(df, f"{folder}/{table}", table)
    back = stage_text.scan_stage_table(spark, f"{folder}/{table}", table)
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_line_numbers_across_many_splits(spark, folder):
    lines = spark.createDataFrame([(f"line {i:05d}",) for i in range(3000)], "line string")
    path = f"{folder}/many.txt"
    stage_text.write_model_text(lines.select(
        F.lit("a").alias("w1"), F.lit("b").alias("w2"), F.col("line").alias("w3"), F.lit(0.5).alias("prob")
    ), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        numbered = stage_text.read_lines_numbered(spark, path, f"{folder}/numbering-many")
        got = [(r.position, r.line) for r in numbered.orderBy("position").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [p for p, _ in got] == list(range(1, 3001))
    assert [line for _, line in got] == [f"a b line {i:05d}\t0.5" for i in range(3000)]


def test_stage_table_as_parquet(spark, folder):
    counts = spark.createDataFrame(COUNTS, "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    stage_text.write_stage_table(counts, f"{folder}/counts_parquet", "counts", fmt="parquet")
    back = spark.read.parquet(f"{folder}/counts_parquet")
    assert sorted(tuple(r) for r in back.collect()) == sorted(COUNTS)
    with pytest.raises(ValueError):
        stage_text.write_stage_table(counts, f"{folder}/nowhere", "unknown")
