"""Half-up (away from zero) rounding computed from exact values.

Ratios of whole numbers are rounded with integer arithmetic so that, for
example, 23 / 40 gives exactly 0.58; floating-point division followed by
``round`` can land on the wrong side of a tie. Money is summed as a
decimal, so totals and means do not depend on partitioning or row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add up amounts exactly (amounts carry at most a few decimals).
MONEY = "decimal(30,6)"


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """round_half_up(num / den, digits) for whole-number num, den; NULL when den is NULL or 0."""
    num = num.cast("long")
    den = den.cast("long")
    scale = 10**digits
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(num)
    b = F.abs(den)
    q = _floor_div(a * (2 * scale) + b, b * 2)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        (sign * q).cast("double") / F.lit(float(scale))
    )


def mean_half_up(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of a whole-number column, NULLs ignored, rounded half up from the exact value."""
    c = F.col(c) if isinstance(c, str) else c
    return ratio_half_up(F.sum(c.cast("long")), F.count(c), digits)


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a money column, returned as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.try_cast(MONEY)).cast("double")


def micros(c: Column | str) -> Column:
    """A value as whole micro-units, exact with at most six decimals; NULL if it has over 24 digits before the point."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.try_cast(MONEY) * F.lit(10**6)).cast("decimal(38,0)")


def mean_micros_half_up(total_micros: Column, n: Column, digits: int) -> Column:
    """round_half_up(total_micros / 10**6 / n, digits) by exact integer division; NULL when n is 0 or NULL.

    Summing whole micro-units and dividing with integer arithmetic keeps the
    result independent of partitioning and never rounds twice (Spark's
    decimal division would keep only six decimals before the final rounding).
    """
    total = total_micros.cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    unit = F.lit(10 ** (6 - digits)).cast("decimal(38,0)")
    num = F.abs(total) * 2 + n * unit
    den = n * unit * 2
    quotient = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10**digits)))


def micros_to_double(total_micros: Column) -> Column:
    """A sum of micro-units back in money units, as a double."""
    return (total_micros.cast("decimal(38,0)") * F.lit(Decimal("0.000001"))).cast("double")


def mean_decimal_half_up(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of a column of values with at most six decimals, rounded half up from the exact value."""
    c = F.col(c) if isinstance(c, str) else c
    return mean_micros_half_up(F.sum(micros(c)), F.count(micros(c)), digits)
