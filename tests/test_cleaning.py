"""Cleaning rules for raw corpus lines, one line per rule, in Hebrew letters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW, only_letters
from heldout.operators import cleaning

TAB = "\t"


def heb(text: str) -> str:
    """Map a-z to the Hebrew letters from U+05D0 on, leaving other characters alone."""
    return "".join(chr(0x05D0 + ord(c) - ord("a")) if "a" <= c <= "z" else c for c in text)


# Raw lines made up for the test, many deliberately malformed: raw line, expected
# outcome, expected (w1, w2, w3, unit, occurrences) when kept.
CASES = [
    ("a b c\t2000\t3", "kept", ("a", "b", "c", "2000", 3)),
    ("a b c\t2000\t3\t9\t9", "kept", ("a", "b", "c", "2000", 3)),
    ("a b c\t\t3", "kept", ("a", "b", "c", "", 3)),
    ("", "blank", None),
    ("\t\t", "blank", None),
    ("a b\t2000\t3", "arity", None),
    ("a b c d\t2000\t3", "arity", None),
    ("a b c  \t2000\t3", "kept", ("a", "b", "c", "2000", 3)),
    ("a b \t2000\t3", "arity", None),
    ("a  b\t2000\t3", "kept", ("a", "", "b", "2000", 3)),
    (" a b\t2000\t3", "kept", ("", "a", "b", "2000", 3)),
    (" a b c\t2000\t3", "arity", None),
    ("a b c.\t2000\t3", "alphabet", None),
    ("a b 1\t2000\t3", "alphabet", None),
    ("a b c\t2000\t0", "kept", ("a", "b", "c", "2000", 0)),
    ("a b c\t2000\t-5", "kept", ("a", "b", "c", "2000", -5)),
    ("a b c\t2000\t+5", "kept", ("a", "b", "c", "2000", 5)),
    ("a b\t2000\t?", "arity", None),
    ("a b c\t2000\t?", "bad_count", None),
    ("a b c\t2000\t 5", "bad_count", None),
    ("a b c\t2000\t5 ", "bad_count", None),
    ("a b c\t2000\t1,000", "bad_count", None),
    ("a b c\t2000\t2.5", "bad_count", None),
    ("a b c\t2000", "bad_count", None),
    ("a b c", "bad_count", None),
    ("a b c\t2000\t", "bad_count", None),
    ("a b c\t2000\t2147483648", "kept", ("a", "b", "c", "2000", 2147483648)),
    ("a b c\t2000\t9223372036854775807", "kept", ("a", "b", "c", "2000", 9223372036854775807)),
    ("a b c\t2000\t9223372036854775808", "bad_count", None),
    ("a\tb c\t2000\t3", "arity", None),
    ("a b c\t2000\t3", "arity", None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, heb(line)) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq_key bigint, line string")


def test_outcome_of_every_line(lines):
    got = {r.seq_key: r.reason for r in cleaning.classify_lines(lines).collect()}
    assert got == {i: outcome for i, (_, outcome, _) in enumerate(CASES)}


def test_clean_records_values(lines):
    kept = cleaning.clean_records(lines).select("seq_key", "w1", "w2", "w3", "unit", "occurrences").collect()
    expected = {
        i: tuple(heb(v) if isinstance(v, str) else v for v in values)
        for i, (_, outcome, values) in enumerate(CASES)
        if outcome == "kept"
    }
    assert {r.seq_key: tuple(r)[1:] for r in kept} == expected


def test_malformed_lines_are_exactly_the_bad_counts(lines):
    bad = {r.seq_key for r in cleaning.malformed_lines(lines).collect()}
    assert bad == {i for i, (_, outcome, _) in enumerate(CASES) if outcome == "bad_count"}
    assert cleaning.malformed_lines(lines).columns == lines.columns


def test_loaded_records_keep_null_counts_and_units(lines):
    loaded = {r.seq_key: (r.ngram, r.unit, r.occurrences) for r in cleaning.load_ngram_records(lines).collect()}
    assert heb("a b c") + "  " == loaded[7][0]
    assert loaded[24] == (heb("a b c"), None, None)
    assert 3 not in loaded and 4 not in loaded


@pytest.mark.parametrize(
    "char, allowed",
    [
        ("א", True),
        ("ת", True),
        ("ך", True),
        ("׏", False),
        ("׫", False),
        ("ָ", False),
        ("־", False),
        ("׳", False),
        ("א\n", False),
        ("‏", False),
        ("אַ", False),
    ],
)
def test_hebrew_boundaries(spark, char, allowed):
    df = spark.createDataFrame([(char,)], "w string")
    assert df.select(only_letters(F.col("w"), HEBREW)).first()[0] is allowed


def test_rejection_report_has_all_outcomes(spark, lines):
    # The largest 64-bit count is left out: added to other kept counts it would not fit.
    within = lines.where(F.col("seq_key") != 27)
    report = {r.reason: (r.n_lines, r.occurrences) for r in cleaning.rejection_report(within).collect()}
    assert set(report) == set(cleaning.REASONS)
    assert sum(n for n, _ in report.values()) == len(CASES) - 1
    kept = [v[4] for i, (_, o, v) in enumerate(CASES) if o == "kept" and i != 27]
    assert report["kept"] == (len(kept), sum(kept))
    empty = spark.createDataFrame([], "line string")
    assert {r.reason: r.n_lines for r in cleaning.rejection_report(empty).collect()} == dict.fromkeys(cleaning.REASONS, 0)
