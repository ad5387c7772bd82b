"""Every query with an independent SQL statement gives the same rows on Spark and on DuckDB.

The comparison runs on the small table set and on the table set full of odd
rows (NULLs, repeats, dirty values), as bags of rows with the row order ignored.
"""

from __future__ import annotations

import pytest

from carepulse.plans import queries, sql
from tests.compare import assert_same_rows, duck

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small, name):
    df = getattr(queries, name)(spark, small)
    cols, rows = duck(small, sql.statement(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(df.collect(), rows, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    cols, rows = duck(odd, sql.statement(name))
    assert_same_rows(df.collect(), rows, name)
