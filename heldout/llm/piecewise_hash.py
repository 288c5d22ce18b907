"""Context-triggered piecewise hashing: fingerprints that stay partly equal when a text is edited.

A rolling hash over the last seven bytes decides where chunks end, so an edit moves only
the borders near it. Each chunk gives one character of the signature. A fingerprint
``level:signature:signature`` holds the chunks at a block size of ``2 ** level`` bytes and at
twice that, so that texts of somewhat different length still share a block size. Two
fingerprints are compared by the edit distance of signatures of the same block size.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, read_table

WINDOW, MOST_CHUNKS, LOWEST_LEVEL = 7, 64, 2
SLICE = 1 << 20
# A chunk is one of 16,384 CJK characters, so unrelated chunks hardly ever agree and
# Spark's levenshtein, which counts characters, counts chunks.
FIRST_SYMBOL, SYMBOLS = 0x4E00, 0x4000


def _borders(data: bytes, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks at this block size, and the rolling hash there."""
    where, values = [], []
    for start in range(0, len(data), SLICE):
        part = data[max(0, start - WINDOW + 1) : start + SLICE]
        part = bytes(WINDOW - 1) + part if start == 0 else part
        b = np.frombuffer(part, dtype=np.uint8).astype(np.uint32)
        rolling = b[: -WINDOW + 1].copy()
        for k in range(1, WINDOW):
            rolling *= np.uint32(0x2F0B4C47)
            rolling += b[k : len(b) - WINDOW + 1 + k]
        rolling ^= rolling >> np.uint32(15)
        rolling *= np.uint32(0x9E3779B1)
        rolling ^= rolling >> np.uint32(16)
        at = np.flatnonzero((rolling & np.uint32((1 << level) - 1)) == 0)
        where.append(at + start + 1)
        values.append(rolling[at])
    return np.concatenate(where), np.concatenate(values)


def _signature(data: bytes, ends: np.ndarray) -> str:
    cuts = [0, *ends.tolist()]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    view = memoryview(data)
    return "".join(chr(FIRST_SYMBOL + zlib.crc32(view[a:b]) % SYMBOLS) for a, b in zip(cuts, cuts[1:]))


def piecewise_fingerprint(text: str) -> str:
    """Fingerprint of a whole text; the empty text has level 0 and empty signatures."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return "0::"
    level = max(LOWEST_LEVEL, (len(data) // MOST_CHUNKS).bit_length() - 1)
    ends, values = _borders(data, level)
    while len(ends) >= MOST_CHUNKS:
        level += 1
        keep = (values & np.uint32((1 << level) - 1)) == 0 if level <= 32 else np.zeros(len(values), dtype=bool)
        ends, values = ends[keep], values[keep]
    coarser = ends[(values & np.uint32((1 << min(level + 1, 32)) - 1)) == 0]
    return f"{level}:{_signature(data, ends)}:{_signature(data, coarser)}"


def likeness(a: str, b: str) -> Column:
    """Likeness (0 to 1) of two fingerprint columns: one less the edit distance over the longer signature."""
    part = lambda c, i: F.split_part(F.col(c), F.lit(":"), F.lit(i))
    level = lambda c: part(c, 1).cast("int")

    def near(x: Column, y: Column) -> Column:
        return F.coalesce(1 - F.levenshtein(x, y) / F.nullif(F.greatest(F.length(x), F.length(y)), F.lit(0)), F.lit(0.0))

    return (
        F.when(F.col(a) == F.col(b), 1.0)
        .when(level(a) == level(b), F.greatest(near(part(a, 2), part(b, 2)), near(part(a, 3), part(b, 3))))
        .when(level(a) == level(b) + 1, near(part(a, 2), part(b, 3)))
        .when(level(a) + 1 == level(b), near(part(a, 3), part(b, 2)))
        .otherwise(0.0)
    )


def _splice(text: str, following: str) -> str:
    """``text`` with its second half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def _result(doc_id, text: str, own: str, following: str, next_print: str) -> tuple:
    edited = _splice(text, following)
    sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, own, piecewise_fingerprint(edited), next_print


def _arrow(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def compare_with_next(docs: DataFrame, partition_bytes: int = 32 << 20) -> DataFrame:
    """Fingerprint each text, its spliced version and the next document's text, in descending doc_id order.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). The next document of the last is the first;
    rows of equal doc_id follow each other by text, and null doc_ids come last. Texts are
    range-partitioned once; only the first and last text of each partition meet again.
    """
    spark, run = docs.sparkSession, Run(docs.sparkSession, "piecewise")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    order = [F.desc("doc_id"), F.asc("text")]
    schema = f"{RESULT}, part int, edge string, text string"

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose next row is in the same partition, then the partition's two edges with their texts."""
        before = None
        for b in batches:
            out, part = [], b.column(2)[0].as_py() if b.num_rows else 0
            for doc_id, text in zip(b.column(0), b.column(1)):
                doc_id, text = doc_id.as_py(), text.as_py()
                own = piecewise_fingerprint(text)
                if before is None:
                    out.append((None,) * 6 + (part, "first", text))
                else:
                    out.append((*_result(*before, text, own), part, None, None))
                before = doc_id, text, own
            yield _arrow(out, schema)
        if before is not None:
            yield _arrow([(before[0], None, None, before[2], None, None, part, "last", before[1])], schema)

    # Spark places the bounds by a sample of these columns on its driver, so only the beginnings of texts are among them.
    dealt = docs.repartitionByRange(size // partition_bytes + 1, order[0], F.substring("text", 1, 32)).sortWithinPartitions(*order)
    rows = run.save(dealt.withColumn("part", F.spark_partition_id()).mapInArrow(chain, schema), "chained")
    firsts = rows.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    parts = sorted(r[0] for r in firsts.select("next_part").collect())
    follow = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            edges = zip(*(c.to_pylist() for c in b.columns))
            yield _arrow([_result(i, t, own, nxt, piecewise_fingerprint(nxt)) for i, t, own, nxt in edges], RESULT)

    lasts = rows.where("edge = 'last'").join(F.broadcast(follow), "part").join(firsts, "next_part")
    edges = lasts.select("doc_id", "text", "fingerprint", "following").mapInArrow(join_edges, RESULT)
    return rows.where("edge is null").select(edges.columns).unionByName(edges)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise fingerprints of all documents, and how they compare after an edit and with another text."""
    rows = compare_with_next(read_table(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
