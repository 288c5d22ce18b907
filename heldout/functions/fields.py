"""Parsing of tab-separated corpus fields and space-separated grams, JVM-side only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no padding, commas or decimals.
SIGNED_INTEGER = "\\A[+-]?[0-9]+\\z"
# ASCII digits only.
DIGITS = "\\A[0-9]+\\z"
# An empty line or one made of tabs only.
BLANK_LINE = "\\A\\t*\\z"


def _has_at_least(text: Column, sep: str, count: int) -> Column:
    """True when ``text`` contains ``sep`` at least ``count`` times (byte-level, no regex)."""
    if count <= 0:
        return F.lit(True)
    return F.octet_length(F.substring_index(text, sep, count)) < F.octet_length(text)


def field(line: Column, n: int) -> Column:
    """The n-th (1-based) tab-separated field of a line, or null when the line has fewer.

    Cuts the line at tabs on its bytes, without regular expressions or arrays.
    """
    value = F.substring_index(line, "\t", 1) if n == 1 else F.substring_index(F.substring_index(line, "\t", n), "\t", -1)
    return F.when(_has_at_least(line, "\t", n - 1), value)


def gram_of(line: Column) -> Column:
    """The text before the first tab (the whole line without one)."""
    return F.substring_index(line, "\t", 1)


def has_three_words(gram: Column) -> Column:
    """True when the gram is exactly three words: trailing U+0020 spaces are dropped,
    then the gram must hold exactly two spaces (words between them may be empty)."""
    trimmed = F.rtrim(gram)
    return _has_at_least(trimmed, " ", 2) & ~_has_at_least(trimmed, " ", 3)


def gram_word(gram: Column, i: int) -> Column:
    """The i-th (1-based) of the three words of a three-word gram."""
    trimmed = F.rtrim(gram)
    if i == 1:
        return F.substring_index(trimmed, " ", 1)
    if i == 2:
        return F.substring_index(F.substring_index(trimmed, " ", 2), " ", -1)
    return F.substring_index(trimmed, " ", -1)


def parse_signed_long(text: Column) -> Column:
    """Read a 64-bit signed integer written as an optional sign and ASCII digits; else null."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("bigint"))


def parse_digits_long(text: Column) -> Column:
    """Read a non-negative 64-bit integer written as ASCII digits only; else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def parse_year(text: Column) -> Column:
    """Read a year field: ASCII digits that fit a 32-bit int; else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def is_blank_line(line: Column) -> Column:
    """True for an empty line or a line of tabs only."""
    return line.rlike(BLANK_LINE)


def before_first_tab(line: Column) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.substring_index(line, "\t", 1)


def after_first_tab(line: Column) -> Column:
    """Text after the first tab, or null when the line has none."""
    pos = F.instr(line, "\t")
    return F.when(pos > 0, line.substr(pos + 1, F.length(line)))
