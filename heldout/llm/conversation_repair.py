"""Repair of damaged conversations with the fewest edits.

A sound conversation is an optional system turn followed by user and assistant turns in turn,
ending with the assistant. Every turn is kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are found by Hirschberg's divide and conquer: costs worked out forward from
the start and backward from the end, four at a time (one for each state of a sound conversation), meet
in the middle; the best crossing splits the problem in two. Memory is thus in proportion to a
conversation's length, one byte for each turn, and all conversations of a batch are solved together.

Texts stay out of the search. Only a code of each turn's role and fault is put in order, in pieces that
Spark balances, so that a conversation of any length is spread over tasks up to its final code string.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.llm.storage import Run, broadcast_if_small

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2  # costs of the edits K, R, D and I
TRUNCATED = 1  # cost of a truncated turn that stays
FAULTS = ("", "truncated", "blank", "duplicate")
INITIALS = "sua"  # any other role comes fourth
WHITE_SPACE = " \t\n\x0b\x0c\r"
FIRST_CODE = 65  # a turn's code is the letter 'A' + 4 * role + fault
END = 16

# States of a sound conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40


def after_keeping(state: int, role: int) -> int | None:
    """State after a kept turn (role 0 to 2: system, user, assistant; 3: any other), or None where it may not stand."""
    if role == 0:
        return SYSTEM if state == EMPTY else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


def _edit_tables() -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each code and pair of states: cost and number of the best edits of one turn, and the edits by number.

    Edits are up to two insertions, then the turn's own. Their numbers follow the order of the letters.
    """
    found: dict = {}
    for code, state, inserts in product(range(END), range(4), range(3)):
        role, fault = divmod(code, 4)
        before = state
        for _ in range(inserts):
            before = NEXT[before]
        options = [("D", before, DELETE)]
        if fault < 2:
            options += [("R", NEXT[before], REROLE + fault * TRUNCATED), ("K", after_keeping(before, role), KEEP + fault * TRUNCATED)]
        for letter, after, cost in options:
            if after is not None:
                new = (inserts * INSERT + cost, "I" * inserts + letter)
                found[code, state, after] = min(new, found.get((code, state, after), new))
    # After the last turn: what completes the conversation. All ends count as the last state.
    found |= {(END, s, ASSISTANT): (len(i) * INSERT, i) for s, i in enumerate(["", "II", "I", ""])}
    edits = sorted({letters for _, letters in found.values()})
    costs, numbers = np.full((END + 1, 4, 4), NEVER), np.zeros((END + 1, 4, 4), dtype=np.int64)
    for place, (cost, letters) in found.items():
        costs[place], numbers[place] = cost, edits.index(letters)
    return costs, numbers, edits


COSTS, NUMBERS, EDITS = _edit_tables()


def _forward(codes: np.ndarray, start: np.ndarray, size: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs of reaching each state after ``size`` codes from ``start``, and the order of the best edits' letters.

    Edits up to a turn's own letter never begin one another, so their order is settled by their first difference.
    """
    cost = np.full((len(start), 4), NEVER)
    cost[np.arange(len(start)), state] = 0
    order = np.zeros_like(cost)
    for step in range(int(size.max(initial=0))):
        n = np.searchsorted(-size, -step)  # segments come longest first
        code = codes[start[:n] + step]
        key = ((cost[:n, :, None] + COSTS[code]) << 8) + (order[:n, :, None] << 6) + NUMBERS[code]
        best = key.min(axis=1)
        cost[:n] = np.minimum(best >> 8, NEVER)
        order[:n] = (best & 255).argsort(axis=1).argsort(axis=1)
    return cost, order


def _backward(codes: np.ndarray, end: np.ndarray, size: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Costs of getting from each state to ``state`` over the ``size`` codes before ``end``."""
    cost = np.full((len(end), 4), NEVER)
    cost[np.arange(len(end)), state] = 0
    for step in range(int(size.max(initial=0))):
        n = np.searchsorted(-size, -step)
        cost[:n] = np.minimum((COSTS[codes[end[:n] - 1 - step]] + cost[:n, None, :]).min(axis=2), NEVER)
    return cost


def cheapest_edits(conversations: list[bytes]) -> list[tuple[str, int]]:
    """Letters of the cheapest edits and their cost for each string of turn codes.

    Of equally cheap edits those win whose letters come first in ASCII order.
    """
    if not conversations:
        return []
    codes = np.frombuffer(b"".join(c + bytes([FIRST_CODE + END]) for c in conversations), dtype=np.uint8).astype(np.int64) - FIRST_CODE
    ends = np.cumsum([len(c) + 1 for c in conversations])
    low, high = np.append(0, ends[:-1]), ends
    first, last = np.full(len(ends), EMPTY), np.full(len(ends), ASSISTANT)
    chosen, cost = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
    while len(low):
        single = high - low == 1
        at = codes[low[single]], first[single], last[single]
        chosen[low[single]], cost[low[single]] = NUMBERS[at], COSTS[at]
        longest_first = np.argsort(low - high, kind="stable")
        longest_first = longest_first[: len(low) - int(single.sum())]
        low, high, first, last = (x[longest_first] for x in (low, high, first, last))
        middle = (low + high + 1) // 2
        reached, order = _forward(codes, low, middle - low, first)
        left = _backward(codes, high, high - middle, last)
        crossing = (((reached + left) << 2) + order).argmin(axis=1)
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        first, last = np.concatenate([first, crossing]), np.concatenate([crossing, last])
    letters = [EDITS[i] for i in chosen.tolist()]
    totals = np.add.reduceat(cost, np.append(0, ends[:-1])).tolist()
    return [("".join(letters[b - len(c) - 1 : b]), t) for c, b, t in zip(conversations, ends.tolist(), totals)]


# ---------------------------------------------------------------- conversations as tables

ORDER = ["conv_id", "turn", "role", "lead", "digest"]


def _ordered_columns(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts as one space, and the columns that order them."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.substring(text, 1, 32).alias("lead"), F.md5(text).alias("digest"), text.alias("text"),
    )


def _role_number(role: Column) -> Column:
    return F.pmod(F.instr(F.lit(INITIALS), F.substring(role, 1, 1)) + F.when(role == "", -1).otherwise(0) - 1, F.lit(4))


def _codes(turns: DataFrame, run: Run) -> DataFrame:
    """``(conv_id, codes)``: the code letters of each conversation's turns in order."""
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(end == "", 2).when(F.substring(end, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    # Rows that repeat in full stand side by side: all but the first are duplicates, or blank like it.
    rows = turns.select(*ORDER, fault.alias("fault")).groupBy(*ORDER, "fault").agg(F.count("*").cast("int").alias("copies"))
    rows = run.save(rows, "turns")
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    said = ["conv_id", "role", "digest"]
    again = rows.where("fault <> 2").groupBy(*said).agg(F.count("*").alias("n"), F.min(when).alias("first")).where("n > 1")
    again = broadcast_if_small(run.save(again.drop("n"), "said_again"), 100).withColumnsRenamed({c: f"{c}_again" for c in said})
    same = F.lit(True)
    for c in said:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_again"))
    letter = lambda fault: F.char(F.lit(FIRST_CODE) + 4 * _role_number(F.col("role")) + fault)
    repeated = F.when(F.col("fault") == 2, 2).otherwise(3)
    first = F.when(when > F.col("first"), repeated).otherwise(F.col("fault"))
    coded = rows.join(again, same, "left").select(*ORDER, F.concat(letter(first), F.repeat(letter(repeated), F.col("copies") - 1)).alias("codes"))

    def join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = 0
        for b in batches:
            runs = [(c, "".join(x for _, x in g)) for c, g in groupby(zip(b.column(0).to_pylist(), b.column(1).to_pylist()), key=lambda r: r[0])]
            numbers = range(piece, piece + len(runs))
            piece += len(runs)
            yield pa.record_batch([pa.array([c for c, _ in runs], pa.int64()), pa.array(numbers, pa.int64()), pa.array([x for _, x in runs], pa.string())], names=["conv_id", "piece", "codes"])

    dealt = coded.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "codes")
    pieces = dealt.mapInArrow(join_neighbours, "conv_id long, piece long, codes string").withColumn("part", F.spark_partition_id())
    in_order = F.sort_array(F.collect_list(F.struct("part", "piece", "codes")))
    return pieces.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda p: p["codes"]), "").alias("codes"))


REPAIRS = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
LEGAL = np.zeros((4, 4), dtype=bool)
LEGAL[0, 1] = LEGAL[1, 2] = LEGAL[2, 1] = True


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        codes = [c.encode() for c in b.column(1).to_pylist()]
        counts = []
        for c in codes:
            role, fault = np.divmod(np.frombuffer(c, dtype=np.uint8) - FIRST_CODE, 4)
            faults = np.bincount(fault, minlength=4)
            counts.append((faults[2], faults[3], faults[1], len(c) - 1 - LEGAL[role[:-1], role[1:]].sum()))
        edits = cheapest_edits(codes)
        columns = [b.column(0), *[pa.array([int(c[i]) for c in counts], pa.int64()) for i in range(4)]]
        columns += [pa.array([cost for _, cost in edits], pa.int64()), pa.array([letters for letters, _ in edits], pa.string())]
        yield pa.record_batch(columns, names=[c.split()[0] for c in REPAIRS.split(", ")])


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns (conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``, null first; ties go by role, then by the first 32 characters and the hash of the text.
    A null role or text counts as one space. Each turn has one fault at most: ``blank`` (white space only), ``duplicate``
    (role and text occurred before) or ``truncated`` (does not end with a full stop, exclamation or question mark).

    Returns for each conv_id (null is one too) the number of turns with each fault, ``gaps`` (numbers missing between the
    smallest and largest turn), ``illegal`` (neighbouring roles that may not follow each other), and ``cost`` and
    ``audit`` of the edits: K keeps a turn, R gives it the role that is due, D deletes it, I inserts one.
    Extra columns are ignored; no turns give no rows.
    """
    run = Run(turns.sparkSession, "conversations")
    turns = _ordered_columns(turns)
    numbers = turns.groupBy("conv_id", "turn").agg(F.count("*").alias("n")).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")).withColumnRenamed("conv_id", "gap_id")
    found = run.save(_codes(turns, run).mapInArrow(_repair, REPAIRS), "repairs")
    return found.join(gaps, F.col("conv_id").eqNullSafe(F.col("gap_id"))).drop("gap_id")


REPAIRED = "conv_id long, place long, role string, text string, edit string"


def _apply(batches: Iterator[pa.RecordBatch], batch_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Repaired turns from rows in which each conversation's edits come before its turns."""
    out: list[tuple] = []
    conversation, edits, at, state, place = None, "", 0, EMPTY, 0

    def emit(role: str | None, text: str, edit: str) -> None:
        nonlocal state, place
        state = NEXT[state] if edit != "K" else after_keeping(state, INITIALS.index(role[0]))
        out.append((conversation, place, role if edit == "K" else ROLE_NAMES[state], text, edit))
        place += 1

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            emit(None, "", "I")
            at += 1

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        out.clear()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in REPAIRED.split(", ")])

    for b in batches:
        for conv_id, audit, role, text in zip(*b.columns):
            if audit.is_valid:
                insert()
                conversation, edits, at, state, place = conv_id.as_py(), audit.as_py(), 0, EMPTY, 0
                continue
            insert()
            if edits[at] != "D":
                emit(role.as_py(), text.as_py(), edits[at])
            at += 1
            if len(out) >= batch_rows:
                yield flush()
    insert()
    yield flush()


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit`` (K, R or I).

    ``repairs`` comes from ``find_repairs`` over the same turns. Rows of a conversation stand together and in order within
    their partition. They stream through one task, sorted on disk where needed, and are never held together in memory.
    """
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), *[F.lit(None).cast("string").alias(c) for c in ("role", "lead", "digest", "text")], "audit")
    both = audits.unionByName(_ordered_columns(turns).withColumn("audit", F.lit(None).cast("string")))
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
    return dealt.select("conv_id", "audit", "role", "text").mapInArrow(_apply, REPAIRED)
