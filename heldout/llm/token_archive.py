"""Token archives: the ids of a corpus in entropy-coded blocks that are decoded independently.

A static range asymmetric numeral system codes all blocks with one frequency table,
counted over the whole corpus. Inside a block the ids are dealt to interleaved lanes that
one numpy step codes together. Checkpoints keep the lanes' states and the place in the
stream, so that a decoder starts at every checkpoint at once, and a checksum guards the
ids. Blocks hold whole documents and are rows of a Parquet table, so any store that Spark
writes to can hold an archive, and Spark splits it for reading.

Folder layout: ``frequencies`` (token, frequency) and ``blocks`` (first_token, doc_ids,
doc_tokens, data).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, in_id_order, read_table
from heldout.llm.word_encoder import word_encoder

# Frequencies add up to 2 ** PRECISION; states stay in [2 ** 31, 2 ** 63) and move 32 bits at a time.
PRECISION = 20
LOW = np.uint64(1 << 31)
HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, checkpoints, steps between them, checksum
MAGIC = b"RIB1"


class FrequencyTable:
    """Shared code table: frequency and first slot of each token, and the token of each slot."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.token = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.commonest = int(np.argmax(frequencies))

    @staticmethod
    def scale(counts: np.ndarray) -> np.ndarray:
        """Frequencies in proportion to the counts; every counted token gets at least one slot."""
        seen, total = int((counts > 0).sum()), int(counts.sum())
        if seen > 1 << PRECISION:
            raise ValueError(f"{seen} distinct tokens do not fit into 2 ** {PRECISION} slots")
        if not total:
            return np.zeros(len(counts), dtype=np.int64)
        spare = (1 << PRECISION) - seen
        scaled = np.floor(counts.astype(np.float64) / total * spare * (1 - 1e-12)).astype(np.int64) + (counts > 0)
        scaled[np.argmax(counts)] += (1 << PRECISION) - scaled.sum()
        return scaled


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = 512, checkpoint_ids: int = 1 << 17) -> bytes:
    """One self-contained block: header, word offset and lane states of each checkpoint, code words."""
    n = len(ids)
    lanes = max(1, min(lanes, n // 256))
    points = max(1, -(-n // checkpoint_ids))
    steps = -(-n // (lanes * points))
    padded = np.full(points * steps * lanes, table.commonest, dtype=np.int64)
    padded[:n] = ids
    rows = padded.reshape(-1, lanes)
    f, first = table.frequency[rows], table.first[rows]
    state = np.full(lanes, LOW, dtype=np.uint64)
    words, states, ends, written = [], [], [], 0
    for step in range(len(rows) - 1, -1, -1):  # a decoder gets the ids back in reverse order of coding
        full = state >= f[step] << np.uint64(63 - PRECISION)
        if full.any():
            out = state[full].astype("<u4")
            words.append(out)
            written += len(out)
            state = np.where(full, state >> np.uint64(32), state)
        quotient, rest = np.divmod(state, f[step])
        state = (quotient << np.uint64(PRECISION)) + rest + first[step]
        if step % steps == 0:
            states.append(state)
            ends.append(written)
    offsets = written - np.array(ends[::-1], dtype="<u4")
    return b"".join(
        [
            HEADER.pack(MAGIC, n, lanes, points, steps, zlib.crc32(ids.astype("<u4").tobytes())),
            offsets.astype("<u4").tobytes(),
            np.array(states[::-1], dtype="<u8").tobytes(),
            *[w.tobytes() for w in reversed(words)],
        ]
    )


def decode_block(data: bytes, table: FrequencyTable) -> np.ndarray:
    """Ids of a block, from all its checkpoints in parallel; raises ValueError when the checksum differs."""
    magic, n, lanes, points, steps, checksum = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token block")
    at = HEADER.size
    place = np.frombuffer(data, "<u4", points, at).astype(np.int64)
    at += 4 * points
    state = np.frombuffer(data, "<u8", points * lanes, at).reshape(points, lanes).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=at + 8 * points * lanes)
    out = np.empty((points, steps, lanes), dtype=np.uint32)
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(steps):
        slot = state & mask
        out[:, step] = token = table.token[slot]
        state = table.frequency[token] * (state >> np.uint64(PRECISION)) + slot - table.first[token]
        empty = state < LOW
        taken = np.cumsum(empty, axis=1)
        word = words[np.minimum((place[:, None] + taken - 1)[empty], len(words) - 1)]
        state[empty] = state[empty] << np.uint64(32) | word
        place += taken[:, -1]
    ids = out.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged token block: its checksum differs")
    return ids


@lru_cache(maxsize=1)
def _table(frequencies: bytes) -> FrequencyTable:
    return FrequencyTable(np.frombuffer(frequencies, dtype="<i8"))


BATCH = "part int, first long, doc_ids array<bigint>, doc_tokens array<int>, ids binary"
BLOCK = "first_token long, doc_ids array<bigint>, doc_tokens array<int>, data binary"


def _record(*columns, names: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [f.split(" ") for f in names.split(", ")]
    return pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def write_token_archive(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, block_ids: int = 1 << 18, partition_bytes: int = 24 << 20) -> None:
    """Encode ``docs (doc_id, text)`` in ascending doc_id order and write the archive to ``path``.

    ``end_id`` follows each document. A null text is empty. Blocks close at the first document end after
    ``block_ids`` ids. ``tokenizer_file`` is read on Spark's driver, which sends it to the tasks.
    """
    spark, run = docs.sparkSession, Run(docs.sparkSession, "tokens")
    with open(tokenizer_file, "rb") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        doc_ids, sizes, data, first, part, held = [], [], [], 0, 0, 0

        def block():
            # Two bytes hold an id of a vocabulary of up to 65,536 tokens; the first byte tells the width.
            ids = np.frombuffer(b"".join(data), dtype="<u4")
            stored = b"2" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"4" + ids.tobytes()
            return _record([part], [first], [doc_ids], [sizes], [stored], names=BATCH)

        for b in batches:
            for doc_id, text, p in zip(*b.columns):
                part = p.as_py()
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id.as_py())
                sizes.append(len(ids) // 4)
                data.append(ids)
                held += sizes[-1]
                if held >= block_ids:
                    yield block()
                    first += held
                    doc_ids, sizes, data, held = [], [], [], 0
        if held:
            yield block()

    tokens = in_id_order(docs, partition_bytes).mapInArrow(tokenize, BATCH)
    saved = run.path("ids")
    tokens.write.option("compression", "zstd").parquet(saved)
    tokens = spark.read.parquet(saved)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for b in batches:
            for ids in b.column(0):
                found = np.bincount(_ids(ids.as_py()))
                size = max(len(found), len(counts))
                counts = np.pad(counts, (0, size - len(counts))) + np.pad(found, (0, size - len(found)))
        seen = np.flatnonzero(counts)
        yield _record(seen, counts[seen], names="token int, n long")

    counted = tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 0, dtype=np.int64)
    counts[counted["token"]] = counted["n"]
    scaled = FrequencyTable.scale(counts)
    spark.createDataFrame([(int(t), int(scaled[t])) for t in np.flatnonzero(scaled)], "token int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(scaled.astype("<i8").tobytes())

    # One number for each partition of the sorted corpus: the ids before it.
    lengths = tokens.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x))).collect()
    before, total = {}, 0
    for part, n in sorted(lengths):
        before[part], total = total, total + n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, first, doc_ids, doc_tokens, ids in zip(*b.columns):
                data = encode_block(_ids(ids.as_py()), _table(table.value))
                yield _record([before[part.as_py()] + first.as_py()], [doc_ids.as_py()], [doc_tokens.as_py()], [data], names=BLOCK)

    tokens.mapInArrow(encode, BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype="<u2" if stored[:1] == b"2" else "<u4", offset=1)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian, 4 bytes each)."""
    pairs = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(pairs["token"].max()) + 1 if len(pairs) else 0, dtype="<i8")
    frequencies[pairs["token"]] = pairs["frequency"]
    table = spark.sparkContext.broadcast(frequencies.tobytes())
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, doc_ids, doc_tokens, data in zip(*b.columns):
                sizes = np.array(doc_tokens.as_py(), dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = memoryview(decode_block(data.as_py(), _table(table.value)).astype("<u4").tobytes())
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield _record(doc_ids.as_py(), first.as_py() + ends - sizes, sizes, texts, names=schema)

    return spark.read.parquet(f"{path}/blocks").select("first_token", "doc_ids", "doc_tokens", "data").mapInArrow(decode, schema)


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as a token archive, read it back and return each document's place and checksum."""
    path = Run(spark, "token-archive").path("archive")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_archive(read_table(spark, tables_dir, "documents"), tokenizer_file, path, end_id=2)
    return read_token_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
