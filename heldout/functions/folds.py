"""Reproducible two-fold split of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_of(seed: int, unit: Column, w1: Column, w2: Column, w3: Column) -> Column:
    """Fold 0 or 1 of a record, from the MD5 of ``'<seed> <unit> <w1> <w2> <w3>'``.

    The text is hashed as UTF-8; a first hex digit of 0 to 7 gives fold 0, else 1.
    The rule depends only on the record's values, so it is the same under any
    partitioning, ordering or re-execution of a lost task, and SQL engines with an
    ``md5`` function reproduce it. Records equal in unit and words share a fold.
    """
    text = F.concat_ws(" ", F.lit(str(int(seed))), unit, w1, w2, w3)
    return F.when(F.substring(F.md5(text), 1, 1) < F.lit("8"), F.lit(0)).otherwise(F.lit(1))
