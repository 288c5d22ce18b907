"""Fold assignment and trigram counting.

Counting is one hash aggregation keyed by the trigram. Spark sums inside each map
task first (partial aggregation), so the shuffle carries at most one row per
trigram and task, however often a trigram or a hot word pair repeats; the exchange
is keyed by all three words, so a hot word pair spreads over many reducers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW
from heldout.functions.folds import fold_of
from heldout.operators.cleaning import filter_alphabet, filter_arity, load_ngram_records

GRAM = ["w1", "w2", "w3"]


def assign_folds(trigrams: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 or 1) to each record from a seeded hash of its unit and words."""
    return trigrams.withColumn(
        "fold", fold_of(seed, F.col("unit"), F.col("w1"), F.col("w2"), F.col("w3"))
    )


def fold_sums(folded: DataFrame) -> list:
    """Aggregate expressions ``r0``, ``r1``: occurrences per fold, 0 for an absent fold."""
    occ = F.col("occurrences")
    return [
        F.sum(F.when(F.col("fold") == 0, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r0"),
        F.sum(F.when(F.col("fold") == 1, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r1"),
    ]


def count_by_fold(folded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per trigram (and extra ``keys``): occurrences in fold 0 and fold 1."""
    group = list(keys or []) + GRAM
    return folded.groupBy(*group).agg(*fold_sums(folded))


def corpus_total(records: DataFrame) -> DataFrame:
    """One row ``n``: the summed occurrences of the cleaned records, 0 when there are none."""
    return records.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("n"))


def merge_partial_counts(*counts: DataFrame) -> DataFrame:
    """Merge count tables from separate runs, shards or fragments into one row per trigram.

    Partial + final aggregation at user level: the tables are stacked (UNION ALL)
    and summed per trigram; any split of the input into tables gives the same rows.
    """
    stacked = reduce(
        lambda a, b: a.unionByName(b), [c.select(*GRAM, "r0", "r1") for c in counts]
    )
    return stacked.groupBy(*GRAM).agg(
        F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1")
    )


def fold_balance(folded: DataFrame) -> DataFrame:
    """Records, occurrences and distinct trigrams per fold; both folds always present.

    Distinct trigrams are counted from one pre-aggregated row per (fold, trigram),
    never by collecting a fold's trigrams into one task.
    """
    spark = folded.sparkSession
    per_gram = folded.groupBy("fold", *GRAM).agg(
        F.count(F.lit(1)).alias("_records"), F.sum("occurrences").alias("_occ")
    )
    per_fold = per_gram.groupBy("fold").agg(
        F.sum("_records").alias("n_records"),
        F.sum("_occ").alias("occurrences"),
        F.count(F.lit(1)).alias("n_trigrams"),
    )
    folds = spark.createDataFrame([(0,), (1,)], "fold int")
    return (
        F.broadcast(folds)
        .join(per_fold, "fold", "left")
        .select(
            "fold",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "occurrences", "n_trigrams")],
        )
    )


def keyed_records(records: DataFrame, raw: list[Column], alphabet: str = HEBREW, seed: int = 42) -> DataFrame:
    """Typed records (ngram, unit, occurrences) as (``_raw``, ``_row``, w1, w2, w3, r0, r1), before any aggregation.

    Readable rows have null ``_raw`` and ``_row`` and their occurrences in r0 or r1 by
    fold. Rows that pass both cleaning filters but whose count cannot be read carry
    the ``raw`` columns (``_raw``) and a row id (``_row``, from the scan position, so
    a re-run task gives the same ids), with zero counts.
    """
    passed = filter_alphabet(filter_arity(records), alphabet)
    bad = F.col("occurrences").isNull()
    occ = F.coalesce(F.col("occurrences"), F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return assign_folds(passed, seed).select(
        F.when(bad, F.struct(*raw)).alias("_raw"),
        F.when(bad, F.monotonically_increasing_id()).alias("_row"),
        "w1",
        "w2",
        "w3",
        F.when(F.col("fold") == 0, occ).otherwise(zero).alias("r0"),
        F.when(F.col("fold") == 1, occ).otherwise(zero).alias("r1"),
    )


def keyed_with_malformed(lines: DataFrame, alphabet: str = HEBREW, seed: int = 42) -> DataFrame:
    """Raw lines cleaned and keyed as by ``keyed_records``; malformed rows carry their whole raw row."""
    return keyed_records(load_ngram_records(lines), [F.col(c) for c in lines.columns], alphabet, seed)


def sum_keyed(keyed: DataFrame) -> DataFrame:
    """Sum r0 and r1 per (``_raw``, ``_row``, trigram): counts for readable rows, one
    group per malformed row."""
    return keyed.groupBy("_raw", "_row", *GRAM).agg(
        F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1")
    )


def count_with_malformed(lines: DataFrame, alphabet: str = HEBREW, seed: int = 42) -> DataFrame:
    """Fold counts of the clean records and the malformed rows, from one scan of the lines.

    Readable rows are grouped by trigram; every malformed row is a group of its own
    (see ``keyed_with_malformed``). One partial-then-final aggregation thus yields
    the counts and the quarantine together: the corpus is read once, the raw
    columns travel through the shuffle only for malformed rows, and repeated
    malformed rows stay separate rows spread over tasks.
    """
    return sum_keyed(keyed_with_malformed(lines, alphabet, seed))
