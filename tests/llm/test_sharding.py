"""Balanced shards: every row once, gapless slots, near-equal loads, groups of equal texts together."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from heldout.llm.sharding import assign_shards, balanced_shards


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_all_documents_are_placed_in_balance(spark, data_dir):
    rows = balanced_shards(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    check_slots(rows)
    sizes, shard_of = defaultdict(int), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        shard_of[data].add(r.shard)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 24
    assert all(len(s) == 1 for s in shard_of.values())


def test_small_groups_filled_by_many_tasks_stay_balanced(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.expr("repeat(concat(id, ' '), 1 + int(id % 37))").alias("text"))
    rows = assign_shards(docs, shards=8, large_share=0.003, groups_per_task=500).collect()
    assert len(rows) == 20_000
    check_slots(rows)
    for load in (lambda r: r.size, lambda r: 1):
        sums = defaultdict(int)
        for r in rows:
            sums[r.shard] += load(r)
        assert len(sums) == 8 and max(sums.values()) < 1.02 * min(sums.values())


def test_hot_group_is_split_and_odd_rows_are_kept(spark):
    rows = [(i, "one common text", 0, 0) for i in range(400)] + [(i, f"text {i} {'x' * (i % 50)}", 0, 0) for i in range(400, 1200)]
    rows += [(None, None, 0, 0), (7, None, 0, 0), (7, "", 0, 0), (7, "", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, part int")
    got = assign_shards(docs, shards=6).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    check_slots(got)
    sums = defaultdict(int)
    for r in got:
        sums[r.shard] += r.size
    assert max(sums.values()) < 1.1 * min(sums.values())
    assert assign_shards(docs.limit(0)).count() == 0
