"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import duckdb
import pytest

from heldout.plans import jobs
from heldout.plans.reference_sql import reference_queries
from tests.compare import same_rows

TABLES = ("gram_lines", "count_lines", "context_pairs", "documents")
NAMES = sorted(reference_queries())


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small_duck(small_tables):
    return duck_for(small_tables)


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_for(odd_tables)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_tables, small_duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, small_tables).collect()]
    ok, msg = same_rows(got, small_duck.execute(reference_queries()[name]).fetchall())
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_tables, odd_duck, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd_tables).collect()]
    ok, msg = same_rows(got, odd_duck.execute(reference_queries()[name]).fetchall())
    assert ok, msg
