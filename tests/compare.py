"""Helpers that compare a Spark result with the same query run on DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["raw_admissions", "raw_beds", "population", "municipality_directory", "registry_pages", "population_sheets"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, what: str = "") -> None:
    a = normalized([tuple(r) for r in spark_rows])
    b = normalized(duck_rows)
    assert len(a) == len(b), f"{what}: {len(a)} rows from Spark, {len(b)} from the SQL statement"
    for x, y in zip(a, b):
        assert x == y, f"{what}: first difference {x} != {y}"
