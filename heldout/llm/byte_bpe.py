"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut where the usual pattern for these vocabularies cuts them: contractions
('s 't 're 've 'm 'll 'd), runs of letters, of numbers and of other signs, each with one
leading space, and white space. No regular expression runs. Every code point is mapped to a
symbol, every symbol to a transition function of a four-state automaton, packed in one
byte. Composing such functions is associative, so a blocked prefix scan gives the state
before every character at once, and with it the places where a piece begins.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import read_table

# States: a run of letters, numbers or other signs is open, or none that the next character could join.
LETTER, NUMBER, OTHER, CLOSED = range(4)
SPACE, BLANK = 3, 4  # classes beside the first three: U+0020, other white space


def _function(to: list[int]) -> int:
    """Pack a map of the four states into one byte, two bits each."""
    return sum(s << 2 * i for i, s in enumerate(to))


# symbol: (state after it by state before it, states before it that it joins)
SYMBOLS = {
    "letter": ([LETTER] * 4, {LETTER}),
    "number": ([NUMBER] * 4, {NUMBER}),
    "other": ([OTHER] * 4, {OTHER}),
    # A space before a word belongs to that word's piece.
    "space+letter": ([LETTER] * 4, set()),
    "space+number": ([NUMBER] * 4, set()),
    "space+other": ([OTHER] * 4, set()),
    # White space before a word is a piece without its last character, which stands alone unless it is a space.
    "last blank": ([CLOSED] * 4, set()),
    "blank": ([CLOSED] * 4, {CLOSED}),
    # An apostrophe that begins a piece begins a contraction; one inside a run of signs does not.
    "apostrophe": ([LETTER, LETTER, OTHER, LETTER], {OTHER}),
    "only letter, then blank": ([LETTER] * 4, {LETTER}),
    "only letter": ([CLOSED, LETTER, LETTER, LETTER], {LETTER}),
    "first letter": ([NUMBER, LETTER, LETTER, LETTER], {LETTER}),
    "second letter, then blank": ([LETTER] * 4, {LETTER, NUMBER}),
    "second letter": ([LETTER, CLOSED, LETTER, LETTER], {LETTER, NUMBER}),
}
CODE = {name: i for i, name in enumerate(SYMBOLS)}
FUNCTIONS = np.array([_function(to) for to, _ in SYMBOLS.values()], dtype=np.uint8)
JOINS = np.array([[s in joined for s in range(4)] for _, joined in SYMBOLS.values()])
# COMPOSE[f << 8 | g]: first f, then g.
_maps = np.arange(256)[:, None] >> 2 * np.arange(4) & 3
_chained = np.take_along_axis(np.broadcast_to(_maps, (256, 256, 4)), np.broadcast_to(_maps[:, None], (256, 256, 4)), axis=2)
COMPOSE = (_chained << 2 * np.arange(4)).sum(axis=2).astype(np.uint8).ravel()


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """Class of every code point: letter, number, other, space or other white space."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    blanks = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    table[blanks] = BLANK
    table[ord(" ")] = SPACE
    return table


def scan_states(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """State before each position, from the closed state, by a prefix scan over transition functions."""
    n = len(functions)
    if n <= width:
        states, s = np.empty(n, dtype=np.uint8), CLOSED
        for i, f in enumerate(functions.tolist()):
            states[i], s = s, f >> 2 * s & 3
        return states
    identity = _function([0, 1, 2, 3])
    padded = np.full(-(-n // width) * width, identity, dtype=np.uint8)
    padded[:n] = functions
    steps = np.ascontiguousarray(padded.reshape(-1, width).T)  # step k of all blocks side by side
    done = np.empty_like(steps)
    done[0] = identity
    for k in range(1, width):
        done[k] = COMPOSE[done[k - 1].astype(np.uint16) << 8 | steps[k - 1]]
    whole = COMPOSE[done[-1].astype(np.uint16) << 8 | steps[-1]]
    before = scan_states(whole, width)
    return (done >> 2 * before & 3).T.ravel()[:n]


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Positions in a text's code points where pieces begin."""
    n = len(points)
    kind = code_point_classes()[points]
    after = np.append(kind[1:], BLANK)
    blank = kind >= SPACE
    word_next = after < SPACE
    symbol = np.where(blank, np.where(word_next, CODE["last blank"], CODE["blank"]), kind)
    spaces = (kind == SPACE) & word_next
    symbol[spaces] = CODE["space+letter"] + after[spaces]
    marks = np.flatnonzero(points[:-1] == ord("'"))
    if marks.size:
        ahead = np.concatenate([points, [0, 0]])
        one, two = ahead[marks + 1], ahead[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        symbol[marks[short | long]] = CODE["apostrophe"]
        for at, name in ((marks[short] + 1, "only letter"), (marks[long] + 2, "second letter")):
            symbol[at] = np.where(after[at] >= SPACE, CODE[f"{name}, then blank"], CODE[name])
        symbol[marks[long] + 1] = CODE["first letter"]
    begins = ~JOINS[symbol, scan_states(FUNCTIONS[symbol])]
    if n:
        begins[0] = True
    return np.flatnonzero(begins)


def cut_long(text: str, limit: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about ``limit`` characters, cut before a single word's leading space, where a piece begins."""
    start = 0
    while len(text) - start > limit:
        cut = text.find(" ", start + limit)
        while cut >= 0 and text[cut + 1 : cut + 2].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 >= len(text):
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


class ByteBPE:
    """Encoder and decoder for a rank file: one base64 token and its rank on each line."""

    CACHED_PIECES = 400_000

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.pieces: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbouring pair of lowest rank, leftmost first, until no pair is a token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        following, previous, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        rank = self.ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = following[i] if end[i] else n
            if j >= n or end[j] != stop:
                continue  # one of the two has been merged since
            end[i], end[j] = stop, 0
            following[i] = k = following[j]
            if k < n:
                previous[k] = i
                if (r := rank(piece[i : end[k]])) is not None:
                    heapq.heappush(heap, (r, i, end[k]))
            if (h := previous[i]) >= 0 and (r := rank(piece[h:stop])) is not None:
                heapq.heappush(heap, (r, h, stop))
        return [self.ranks[piece[i : end[i]]] for i in range(n) if end[i]]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        out = []
        for part in cut_long(text):
            points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            starts = piece_starts(points).tolist()
            pieces = [part[a:b] for a, b in zip(starts, [*starts[1:], len(part)])]
            try:
                out.append(b"".join(map(self.pieces.__getitem__, pieces)))
            except KeyError:
                out.append(self._encode_new(pieces))
        return np.frombuffer(b"".join(out), dtype="<u4")

    def _encode_new(self, pieces: list[str]) -> bytes:
        if len(self.pieces) > self.CACHED_PIECES:
            self.pieces.clear()
        for p in set(pieces).difference(self.pieces):
            self.pieces[p] = np.array(self.merge(p.encode("utf-8", "surrogatepass")), dtype="<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte position of each token in the decoded text, and the text's length at the end."""
        return np.concatenate([[0], np.cumsum(self.token_sizes[ids])])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, each copied to its offset."""
        out = []
        for start in range(0, len(ids), 1 << 20):
            part = ids[start : start + (1 << 20)]
            at = self.offsets(part)
            shift = np.repeat(self.token_ends[part] - at[1:], self.token_sizes[part])
            out.append(self.token_bytes[shift + np.arange(at[-1])].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> ByteBPE:
    return ByteBPE(rank_file)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode ``docs (doc_id, text)`` and decode the ids again.

    ``rank_file`` is a path on Spark's driver, which sends the file to the tasks. Returns ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (decimal ids joined by a space) and ``decoded_sha256``, one row for each
    input row. A null text counts as empty.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(ranks.value)
        for b in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in b.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest())
                decoded_sha.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.record_batch(
                [b.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(read_table(spark, tables_dir, "documents"), rank_file)
