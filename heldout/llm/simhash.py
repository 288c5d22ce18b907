"""SimHash near-duplicates: 64-bit fingerprints linked when they differ in few bits.

Equal fingerprints are one class from the start. Classes are compared only with
those that agree in one of ``max_bits + 1`` blocks of the fingerprint (two
fingerprints within the distance must agree in at least one block). Inside such a
bucket the comparison is bit-sliced: bit planes are stored vertically, so that one
machine word holds one bit of 64 neighbours, carry-save counters add up 64 distances
at a time, and a word is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.components import connected_components
from heldout.llm.storage import Run, read_table

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# A bucket of more classes is linked through shared one-bit neighbours instead of pairwise.
LARGEST_BUCKET = 2048


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are cut at ASCII white space. A text of fewer words
    than ``shingle`` is one shingle; one without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, glue = xxhash.xxh64_intdigest, b" ".join
    if len(words) < shingle:
        hashes = [digest(glue(words), seed)]
    else:
        hashes = [digest(glue(w), seed) for w in zip(*(words[i:] for i in range(shingle)))]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):  # bounds the bit matrix of a very long text
        part = np.array(hashes[start : start + 65536], dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs (doc_id, text)`` to ``(doc_id, fp)``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.record_batch([b.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


# --- Bit-sliced comparison -------------------------------------------------------------------


def bit_planes(fps: np.ndarray) -> np.ndarray:
    """64 rows; row k holds bit k of every fingerprint, 64 of them to a word, and two spare words."""
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    words = len(fps) // 64 + 3
    out = np.zeros((64, words * 8), dtype=np.uint8)
    out[:, : packed.shape[1]] = packed
    return out.view("<u8")


def close_pairs(fps: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j < ends[i], of fingerprints at most ``max_bits`` bits apart.

    ``ends[i]`` is the end of i's bucket in ``fps``, which lists one bucket after another.
    """
    planes, n_counters = bit_planes(fps), max(1, int(max_bits).bit_length())
    # Counters start so high that the first difference too many carries out of the top one.
    start = (1 << n_counters) - 1 - max_bits
    left, right = [], []
    first = np.arange(len(fps)) + 1
    live = np.flatnonzero(first < ends)
    while live.size:
        at = first[live]
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        back = (np.uint64(64) - shift) & np.uint64(63)
        spill = np.where(shift == 0, np.uint64(0), ALL)
        room = np.minimum(ends[live] - at, 64).astype(np.uint64)
        beyond = np.where(room == 64, np.uint64(0), ALL << (room & np.uint64(63)))
        own, over = fps[live], beyond.copy()
        counters = [np.full(live.size, ALL if start >> b & 1 else 0, dtype=np.uint64) for b in range(n_counters)]
        rows = np.arange(live.size)
        for k in range(64):
            window = (planes[k][word] >> shift) | ((planes[k][word + 1] << back) & spill)
            carry = window ^ (np.uint64(0) - (own >> np.uint64(k) & np.uint64(1)))
            for b, c in enumerate(counters):
                counters[b], carry = c ^ carry, c & carry
            over |= carry
            if k % 8 == 7 and k < 63:
                keep = over != ALL
                if not keep.all():
                    rows, word, shift, back, spill, own, over = (x[keep] for x in (rows, word, shift, back, spill, own, over))
                    counters = [c[keep] for c in counters]
                if not rows.size:
                    break
        hit = np.flatnonzero(over != ALL)
        if hit.size:
            bits = np.unpackbits((~over[hit]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            r, c = np.nonzero(bits)
            left.append(live[rows[hit[r]]])
            right.append(at[rows[hit[r]]] + c)
        first = first + 64
        live = live[first[live] < ends[live]]
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest position reachable over the pairs (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _bucket_links(max_bits: int):
    """Arrow batches sorted by bucket to links: each class to the smallest one it reaches in the bucket."""

    def links(bucket: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(bucket)) + 1
        ends = np.append(edges, len(bucket))[np.searchsorted(edges, np.arange(len(bucket)), side="right")]
        label = smallest_linked(len(fps), *close_pairs(fps, ends, max_bits))
        moved = np.flatnonzero(label != np.arange(len(fps)))
        signed = fps.view(np.int64)
        return pa.record_batch([pa.array(signed[moved]), pa.array(signed[label[moved]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, fps = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for b in batches:
            bucket = np.concatenate([bucket, b.column(0).to_numpy(zero_copy_only=False)])
            fps = np.concatenate([fps, b.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield links(bucket[:whole], fps[:whole])
                bucket, fps = bucket[whole:], fps[whole:]
        if len(bucket):
            yield links(bucket, fps)

    return run


def fingerprint_links(classes: DataFrame, max_bits: int, run: Run, largest_bucket: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect every two distinct fingerprints within ``max_bits`` bits.

    ``classes`` holds distinct fingerprints ``fp``. Not every close pair gets a row of
    its own, but its two ends are always connected. Buckets of up to ``largest_bucket``
    classes are compared bit-sliced in one task each. For larger ones every class
    lists the values within half the distance of it: two classes are within the
    distance exactly when their lists meet, so linking each list entry to its
    smallest class loses nothing, and no bucket is gathered anywhere.
    """
    blocks, keys, low = max_bits + 1, [], 0
    for i in range(blocks):
        high = 64 * (i + 1) // blocks
        part = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys.append((part * blocks + i) if high - low < 60 else F.xxhash64(part))
        low = high
    keyed = classes.select("fp", F.explode(F.array(*keys)).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    keyed = run.save(keyed.join(sizes, "bucket"), "buckets")
    small = keyed.where(F.col("n") <= largest_bucket).select("bucket", "fp")
    sliced = (
        small.repartition("bucket").sortWithinPartitions("bucket", "fp").mapInArrow(_bucket_links(max_bits), "a long, b long")
    )
    crowded = keyed.where(F.col("n") > largest_bucket).select("fp").distinct()
    return sliced.unionByName(_midpoint_links(crowded, max_bits))


def _midpoint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links over shared near values: for distance 2, the value itself and its 64 one-bit neighbours.

    An odd distance is split unevenly: the list of one side is one bit wider, so lists
    are taken for the larger half and each meeting is checked against the distance.
    """
    near = F.array("fp")
    for _ in range((max_bits + 1) // 2):
        flips = F.array(*[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
        near = F.array_distinct(F.concat(near, F.flatten(F.transform(near, lambda v: F.transform(flips, lambda f: v.bitwiseXOR(f))))))
    listed = classes.select("fp", F.explode(near).alias("value"))
    smallest = listed.groupBy("value").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    if max_bits % 2 == 0:
        return listed.join(smallest, "value").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()
    other = listed.withColumnRenamed("fp", "b")
    return (
        listed.join(other, "value")
        .where((F.col("fp") > F.col("b")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("b"))) <= max_bits))
        .select(F.col("fp").alias("a"), "b")
        .distinct()
    )


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fp`` (signed 64-bit) and ``component_id``, the smallest doc_id
    of the group. Null, empty and blank texts have fingerprint zero and link like any
    other. A null doc_id keeps its row; it names a group only if all others are null.
    """
    run = Run(docs.sparkSession, "simhash")
    prints = run.save(fingerprints(docs, shingle), "fingerprints")
    classes = run.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    linked = connected_components(fingerprint_links(classes.select("fp"), max_bits, run), run)
    linked = run.save(linked.withColumnRenamed("node", "fp").join(classes, "fp"), "linked")
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(named, "component").select("fp", "component_id")
    alone = classes.join(moved.select("fp"), "fp", "left_anti").select("fp", F.col("first_id").alias("component_id"))
    return prints.join(moved.unionByName(alone), "fp").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates that it belongs to."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
