"""Display helpers for the dashboard: Portuguese month names and grouped numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full Portuguese month names, January to December.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]

# Three-letter Portuguese month abbreviations, January to December.
MONTH_SHORT = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]


def _by_month(c: Column, names: list[str]) -> Column:
    expr = None
    for i, name in enumerate(names, start=1):
        cond = c == F.lit(f"{i:02d}")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def month_name(c: Column | str) -> Column:
    """Full month name for the texts '01'..'12', NULL for anything else."""
    return _by_month(F.col(c) if isinstance(c, str) else c, MONTH_NAMES)


def month_short(c: Column | str) -> Column:
    """Abbreviated month name for the texts '01'..'12', NULL for anything else."""
    return _by_month(F.col(c) if isinstance(c, str) else c, MONTH_SHORT)


def grouped_thousands(c: Column | str) -> Column:
    """A whole number written with '.' between groups of three digits (57691 gives '57.691')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.format_number(c.cast("long"), 0), ",", ".")
