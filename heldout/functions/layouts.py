"""Text layouts of the stage tables, as column expressions.

Every stage is a key, a tab and a value of two numbers separated by one space:

- counts: ``w1 w2 w3<TAB>r0 r1``
- stats:  ``N_<fold>_<r><TAB>n_r t_r``
- joined: ``w1 w2 w3<TAB>n_r t_r`` (two lines per trigram, fold not written)
- pooled: ``w1 w2 w3<TAB>n_sum t_sum``
- model:  ``w1 w2 w3<TAB>prob`` (prob in Java's double notation, e.g. ``1.25E-5``)
- total:  ``N`` alone on one line

Numbers are written in decimal by Spark's casts. A null score is written as an
empty value so that it reads back as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heldout.functions.fields import after_first_tab, before_first_tab

# Key of a statistics line: 'N_', the fold, '_', and r with an optional minus sign.
STATS_KEY = "\\AN_([01])_(-?[0-9]+)\\z"
# A counts-like key: three words separated by single spaces (words may be empty).
GRAM_KEY = "\\A([^ \\t]*) ([^ \\t]*) ([^ \\t]*)\\z"
# Two integers separated by one space.
PAIR_VALUE = "\\A(-?[0-9]+) (-?[0-9]+)\\z"


def gram_key(w1: Column, w2: Column, w3: Column) -> Column:
    return F.concat_ws(" ", w1, w2, w3)


def pair_value(a: Column, b: Column) -> Column:
    return F.concat(a.cast("string"), F.lit(" "), b.cast("string"))


def gram_pair_line(w1: Column, w2: Column, w3: Column, a: Column, b: Column) -> Column:
    """``w1 w2 w3<TAB>a b`` — the counts, joined and pooled layouts."""
    return F.concat(gram_key(w1, w2, w3), F.lit("\t"), pair_value(a, b))


def stats_line(fold: Column, r: Column, n_r: Column, t_r: Column) -> Column:
    """``N_<fold>_<r><TAB>n_r t_r``."""
    return F.concat(
        F.lit("N_"), fold.cast("string"), F.lit("_"), r.cast("string"), F.lit("\t"), pair_value(n_r, t_r)
    )


def model_line(w1: Column, w2: Column, w3: Column, prob: Column) -> Column:
    """``w1 w2 w3<TAB>prob``; Spark writes doubles as Java does, which reads back exactly."""
    return F.concat(gram_key(w1, w2, w3), F.lit("\t"), F.coalesce(prob.cast("string"), F.lit("")))


def line_bytes(line: Column) -> Column:
    """UTF-8 size of a line plus its line feed."""
    return F.octet_length(line) + F.lit(1)


def parse_gram_key(key: Column) -> tuple[Column, Column, Column]:
    """Words of a ``w1 w2 w3`` key (empty words allowed); null when the key has another shape."""
    ok = key.rlike(GRAM_KEY)
    return (
        F.when(ok, F.regexp_extract(key, GRAM_KEY, 1)),
        F.when(ok, F.regexp_extract(key, GRAM_KEY, 2)),
        F.when(ok, F.regexp_extract(key, GRAM_KEY, 3)),
    )


def parse_pair_value(value: Column) -> tuple[Column, Column]:
    """The two integers of an ``a b`` value; null when the value has another shape."""
    ok = value.rlike(PAIR_VALUE)
    return (
        F.when(ok, F.regexp_extract(value, PAIR_VALUE, 1).try_cast("bigint")),
        F.when(ok, F.regexp_extract(value, PAIR_VALUE, 2).try_cast("bigint")),
    )


def parse_stats_key(key: Column) -> tuple[Column, Column]:
    """Fold and r of an ``N_<fold>_<r>`` key; null when the key has another shape."""
    fold = F.when(key.rlike(STATS_KEY), F.regexp_extract(key, STATS_KEY, 1).cast("int"))
    r = F.when(key.rlike(STATS_KEY), F.regexp_extract(key, STATS_KEY, 2).try_cast("bigint"))
    return fold, r


def is_stats_key(key: Column) -> Column:
    return key.rlike(STATS_KEY)


def split_key_value(line: Column) -> tuple[Column, Column]:
    """Text before the first tab and text after it (null without a tab)."""
    return before_first_tab(line), after_first_tab(line)


__all__ = [
    "STATS_KEY",
    "gram_key",
    "gram_pair_line",
    "stats_line",
    "model_line",
    "line_bytes",
    "parse_gram_key",
    "parse_pair_value",
    "parse_stats_key",
    "is_stats_key",
    "split_key_value",
]
