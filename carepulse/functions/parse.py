"""Column expressions that type and decode the landed text fields.

All parsing stays inside Spark's own expressions (regex guards plus
``try_cast``), so it runs in whole-stage codegen and never raises on dirty
input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends the text; $ would also match before a final line break.
WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
BELOW_ZERO = r"^-[0.]*[1-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, to: str = "int") -> Column:
    """An optional minus sign then digits, else NULL (leading zeros allowed)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(to))


def decimal_number(c: Column | str) -> Column:
    """An optional minus sign, digits, optionally a point and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def digits_number(c: Column | str, to: str = "int") -> Column:
    """Digits only (no sign), leading zeros dropped, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast(to))


def compact_date(c: Column | str) -> Column:
    """Eight digits forming a real calendar date ``yyyyMMdd``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def sex_label(c: Column | str) -> Column:
    """Decode the sex code: '1' male, '3' female, everything else unknown."""
    c = _col(c)
    return (
        F.when(c == "1", F.lit("Masculino"))
        .when(c == "3", F.lit("Feminino"))
        .otherwise(F.lit("Ignorado"))
    )
