"""Packing tokenised documents into training windows without changing their order.

The ids of all documents, one after another, are cut into windows. Cuts fall on document or
sentence ends. Dynamic programming picks the cuts with the least padding plus penalties for
documents that are cut. The cost of a window is a sum of a term of its start and a term of its
end, so the best start of every window is the front of a monotone queue, and the search
takes time in proportion to the number of possible cuts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import in_id_order, read_table
from heldout.llm.word_encoder import word_encoder

# Penalties in tokens: what padding a cut inside a document must save, at a sentence end or elsewhere.
SENTENCE_CUT, OTHER_CUT = 4, 16
SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Window ends of least total padding and penalty.

    ``places`` are the possible cuts in ascending order, the last being the end of the ids, and no two
    neighbours (nor the first and 0) lie more than ``window`` apart.
    """
    # cost(j) = penalty(j) + min over i of cost(i) + window - (place(j) - place(i))
    starts = deque([(0, 0, -1)])  # (cost + place, place, number), ascending in both
    came = []
    for j, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist())):
        while place - starts[0][1] > window:
            starts.popleft()
        best, _, i = starts[0]
        came.append(i)
        key = best + window + penalty  # cost(j) + place(j)
        while starts and starts[-1][0] >= key:
            starts.pop()
        starts.append((key, place, j))
    cuts, j = [], len(came) - 1
    while j >= 0:
        cuts.append(int(places[j]))
        j = came[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end and their penalties; a sentence above 1/32 of the window gets extra ones."""
    stops = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.union1d(stops, doc_ends)
    gaps = np.diff(places, prepend=0)
    stride = max(1, window // 128)
    wide = np.flatnonzero(gaps > window // 32)
    extra = [np.arange(places[i] - gaps[i] + stride, places[i], stride) for i in wide]
    places = np.union1d(places, np.concatenate(extra)) if extra else places
    penalties = np.full(len(places), OTHER_CUT)
    penalties[np.isin(places, stops, assume_unique=True)] = SENTENCE_CUT
    penalties[np.isin(places, doc_ends, assume_unique=True)] = 0
    return places, penalties


@lru_cache(maxsize=1)
def _ends_sentence(tokenizer_json: bytes) -> np.ndarray:
    """Whether each token of the vocabulary ends a sentence, by its last sign."""
    vocabulary = word_encoder(tokenizer_json).tokenizer.get_vocab()
    byte_form = {s: "".join(_byte_symbols()[b] for b in s.encode()) for s in SENTENCE_ENDS}
    table = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, i in vocabulary.items():
        table[i] = token.removesuffix("</w>").endswith((*SENTENCE_ENDS, *byte_form.values()))
    return table


@lru_cache(maxsize=1)
def _byte_symbols() -> list[str]:
    """How byte-level vocabularies spell each byte: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048, block_ids: int = 1 << 18, partition_bytes: int = 24 << 20) -> DataFrame:
    """Pack ``docs (doc_id, text)``, in ascending doc_id order, into sequences of at most ``window`` ids.

    A null text is empty; ``end_id`` follows each document. Returns a row for each piece of a document:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian, 4 bytes each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Cuts are chosen for about ``block_ids`` ids
    at a time, so memory is bounded by that and the longest text; the last window of such a run stays open for the next.
    Sequence numbers ascend with the documents but leave gaps between partitions.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(held: list[tuple], sequence: int, to_the_end: bool) -> tuple[pa.RecordBatch, int, list[tuple]]:
        """Windows of the documents ``(doc_id, ids, ids packed before)``, and what is left for the next run."""
        joined = b"".join(d for _, d, _ in held)
        ids = np.frombuffer(joined, dtype="<u4")
        sizes, before = np.array([len(d) // 4 for _, d, _ in held]), np.array([n for _, _, n in held])
        doc_ends = np.cumsum(sizes)
        cuts = np.array(choose_cuts(*possible_cuts(ids, doc_ends, _ends_sentence(tokenizer.value), window), window))
        left = []
        if not to_the_end and len(cuts) > 1:
            cuts = cuts[:-1]
            i = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
            doc_id, data, n = held[i]
            packed = int(cuts[-1] - (doc_ends - sizes)[i])
            left = [(doc_id, data[4 * packed :], n + packed), *held[i + 1 :]]
        piece_ends = np.union1d(doc_ends[doc_ends <= cuts[-1]], cuts)
        starts = np.append(0, piece_ends[:-1])
        doc, seq = np.searchsorted(doc_ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
        view = memoryview(joined)
        columns = [
            pa.array([held[d][0] for d in doc], pa.int64()),
            pa.array(starts - (doc_ends - sizes - before)[doc]),
            pa.array(piece_ends - starts),
            pa.array([view[4 * a : 4 * b] for a, b in zip(starts.tolist(), piece_ends.tolist())], pa.binary()),
            pa.array((sizes + before)[doc]),
            pa.array(seq + sequence),
            pa.array(starts - np.append(0, cuts)[seq]),
        ]
        return pa.record_batch(columns, names=[c.split()[0] for c in SCHEMA.split(", ")]), sequence + len(cuts), left

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        held, n, sequence = [], 0, None
        for b in batches:
            for doc_id, text, part in zip(*b.columns):
                sequence = part.as_py() << 40 if sequence is None else sequence
                held.append((doc_id.as_py(), encoder.encode(text.as_py()) + end, 0))
                n += len(held[-1][1]) // 4
                if n >= block_ids:
                    out, sequence, held = pack(held, sequence, False)
                    n = sum(len(d) // 4 for _, d, _ in held)
                    yield out
        if held:
            yield pack(held, sequence, True)[0]

    return in_id_order(docs, partition_bytes).mapInArrow(run, SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
