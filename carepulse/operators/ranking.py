"""Ordering helpers shared by the reports: top-k and numbered rankings.

``top_n`` is ``orderBy(...).limit(n)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps only its own best n rows and
the final merge sees n rows per task, so it never sorts the whole input.

``numbered`` numbers every row of a report table. The report tables it is
used on hold one row per municipality, chapter or month (their size is
bounded by the country's 5,570 municipalities, not by the admission
volume), so the single ordered window it needs stays small whatever the
size of the admission data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def numbered(df: DataFrame, order: list[Column], columns: list[str], name: str = "rank") -> DataFrame:
    """Every row of ``df`` in ``order``, numbered from 1 in column ``name`` (a total order is expected)."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).alias(name), *columns).orderBy(name)


def top_n(df: DataFrame, order: list[Column], n: int, columns: list[str], name: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, numbered from 1 in column ``name``."""
    head = df.orderBy(*order).limit(n)
    return numbered(head, order, columns, name)
