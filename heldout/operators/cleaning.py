"""Cleaning of raw corpus lines: parse, keep three-word grams, keep one alphabet.

All steps are narrow projections and filters, so Spark runs them inside the scan
stage with whole-stage code generation; nothing here shuffles. Every function keeps
the columns it is given (for example the raw ``seq_key``/``shard`` columns) so that
a later step can still report or quarantine the original rows; Catalyst prunes the
ones a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW, only_letters
from heldout.functions.fields import field, gram_of, gram_word, has_three_words, is_blank_line, parse_signed_long

# Outcome of cleaning a raw line, in the order the rules are applied.
REASONS = ("blank", "arity", "alphabet", "bad_count", "kept")

GRAM_COLUMNS = ("w1", "w2", "w3")


def load_ngram_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed records from raw lines ``gram<TAB>unit<TAB>count[<TAB>...]``.

    Blank lines (empty or tabs only) are dropped. ``ngram`` is the first field
    unchanged, ``unit`` the second (null without one), ``occurrences`` the third read
    as a signed 64-bit integer, or null when it is missing or not an optional sign
    followed by ASCII digits that fit in 64 bits. Later fields are ignored.
    """
    line = F.col(line_col)
    return lines.where(~is_blank_line(line)).withColumns(
        {
            "ngram": gram_of(line),
            "unit": field(line, 2),
            "occurrences": parse_signed_long(field(line, 3)),
        }
    )


def filter_arity(records: DataFrame) -> DataFrame:
    """Keep records whose gram is exactly three words, and split it into ``w1, w2, w3``.

    Trailing spaces are dropped and the gram is split at every single space, so words
    may be empty. Other white space is part of a word. Counting spaces and cutting
    at them works on the bytes, without regular expressions or arrays.
    """
    gram = F.col("ngram")
    return records.where(has_three_words(gram)).withColumns(
        {w: gram_word(gram, i + 1) for i, w in enumerate(GRAM_COLUMNS)}
    )


def filter_alphabet(trigrams: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Keep trigrams whose words use only ``alphabet``; rows with a null count are kept."""
    return trigrams.where(only_letters(F.concat("w1", "w2", "w3"), alphabet))


def latest_records(lines: DataFrame) -> DataFrame:
    """Every record (shard, seq_key) once, with its line from the latest delivery that holds it.

    Copies within a delivery and lines that a later one replaced go; a record that only an earlier delivery holds stays.
    Each task keeps the latest line of a record before the one shuffle, which record keys spread evenly.
    """
    latest = F.max(F.struct("landed_at", "line")).alias("latest")
    return lines.groupBy("shard", "seq_key").agg(latest).select("seq_key", "latest.line", "shard", "latest.landed_at")


def clean_records(lines: DataFrame, alphabet: str = HEBREW, line_col: str = "line") -> DataFrame:
    """Records that pass arity and alphabet, with a readable count: the corpus to score."""
    passed = filter_alphabet(filter_arity(load_ngram_records(lines, line_col)), alphabet)
    return passed.where(F.col("occurrences").isNotNull())


def malformed_lines(lines: DataFrame, alphabet: str = HEBREW, line_col: str = "line") -> DataFrame:
    """Raw rows whose gram passes both filters but whose count cannot be read.

    Returns the input rows unchanged (all input columns, nothing added), repeats kept.
    The unreadable-count test comes first: it rejects almost every line with one
    regular expression, so the gram is split and checked only for the few left.
    """
    line = F.col(line_col)
    unreadable = lines.where(~is_blank_line(line) & readable_count(line).isNull())
    passed = filter_alphabet(filter_arity(load_ngram_records(unreadable, line_col)), alphabet)
    return passed.select(*lines.columns)


def rejection_reason(line: Column, alphabet: str = HEBREW) -> Column:
    """The first cleaning rule a raw line fails, or ``'kept'``."""
    gram = gram_of(line)
    words = F.concat(*[gram_word(gram, i) for i in (1, 2, 3)])
    return (
        F.when(is_blank_line(line), F.lit("blank"))
        .when(~has_three_words(gram), F.lit("arity"))
        .when(~only_letters(words, alphabet), F.lit("alphabet"))
        .when(readable_count(line).isNull(), F.lit("bad_count"))
        .otherwise(F.lit("kept"))
    )


def readable_count(line: Column) -> Column:
    """The count field of a raw line when it can be read, else null."""
    return parse_signed_long(field(line, 3))


def classify_lines(lines: DataFrame, alphabet: str = HEBREW, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (first failed rule or ``'kept'``) and the readable ``count``."""
    line = F.col(line_col)
    return lines.withColumns({"reason": rejection_reason(line, alphabet), "count": readable_count(line)})


def rejection_report(lines: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Lines and readable occurrences per cleaning outcome; all five outcomes present.

    One partial-then-final aggregation over five keys, then a right join onto the
    five-row list of reasons so that an outcome with no lines still appears.
    """
    spark = lines.sparkSession
    per_reason = (
        classify_lines(lines, alphabet)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("count").alias("occurrences"))
    )
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS)], "reason string, _order int")
    return (
        F.broadcast(reasons)
        .join(per_reason, "reason", "left")
        .select(
            "reason",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        )
    )


def rejection_by_delivery(lines: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Per delivery ``(shard, landed_at)``: lines landed, kept, malformed and rejected."""
    classified = classify_lines(lines, alphabet)
    reason = F.col("reason")
    return classified.groupBy("shard", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason == "kept").alias("n_kept"),
        F.count_if(reason == "bad_count").alias("n_malformed"),
        F.count_if(~reason.isin("kept", "bad_count")).alias("n_rejected"),
        F.coalesce(F.sum(F.when(reason == "kept", F.col("count"))), F.lit(0)).cast("bigint").alias("occurrences"),
    )
