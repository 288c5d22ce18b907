"""Comparison of Spark results with reference rows: as multisets, doubles with a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if v is None:
        return ("null",)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def _key(row):
    # Doubles are rounded for pairing only; the exact check happens below.
    return tuple(("f", float(f"{x[1]:.9e}")) if x[0] == "f" else x for x in row)


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def same_rows(actual, expected) -> tuple[bool, str]:
    """True when both bags of rows agree, doubles within ``REL_TOL``."""
    a, b = rows_of(actual), rows_of(expected)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    ca, cb = Counter(_key(r) for r in a), Counter(_key(r) for r in b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        return False, f"only in actual: {only_a}; only in expected: {only_b}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if x[0] == "f" and y[0] == "f":
                if not math.isclose(x[1], y[1], rel_tol=REL_TOL, abs_tol=0.0):
                    return False, f"double differs: {ra} vs {rb}"
            elif x != y:
                return False, f"value differs: {ra} vs {rb}"
    return True, ""
