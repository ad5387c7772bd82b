"""Length-of-stay statistics: extremes, quantiles and long-stay counts.

Approximate quantiles use ``percentile_approx`` (a mergeable sketch built
per task and merged after the shuffle). Exact quantiles use
``percentile_disc``, which keeps a value -> count map per group and
merges the maps, so memory grows with the number of distinct stays, not
with the number of admissions, and a dominant group is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_STAY_DAYS = 90

# Relative rank error of the sketch is 1 / accuracy; 1 / 10,000 is far
# inside the one-percentage-point tolerance the reports allow.
SKETCH_ACCURACY = 10000


def _approx(q: float, col: str = "stay_days") -> Column:
    return F.percentile_approx(F.col(col), F.lit(q), F.lit(SKETCH_ACCURACY)).cast("int")


def _exact(q: float, col: str = "stay_days") -> Column:
    """Smallest value v with at least q * n rows <= v."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})").cast("int")


def _long_stays(col: str = "stay_days") -> Column:
    return F.count(F.when(F.col(col) > LONG_STAY_DAYS, 1)).alias("long_stays")


def stay_distribution(silver: DataFrame) -> DataFrame:
    """Exact extremes, approximate p50/p90/p99 and the count of stays above 90 days."""
    return silver.agg(
        F.min("stay_days").alias("min_stay"),
        _approx(0.5).alias("p50"),
        _approx(0.9).alias("p90"),
        _approx(0.99).alias("p99"),
        F.max("stay_days").alias("max_stay"),
        _long_stays(),
    )


def stay_quantiles_exact(silver: DataFrame) -> DataFrame:
    """Exact extremes and p50/p90/p99 (lower quantiles: no interpolation)."""
    return silver.agg(
        F.min("stay_days").alias("min_stay"),
        _exact(0.5).alias("p50"),
        _exact(0.9).alias("p90"),
        _exact(0.99).alias("p99"),
        F.max("stay_days").alias("max_stay"),
    )


def long_stay_count(silver: DataFrame) -> DataFrame:
    """Admissions and those with a stay above 90 days."""
    return silver.agg(F.count(F.lit(1)).alias("admissions"), _long_stays())


def chapter_stay_quantiles(silver: DataFrame) -> DataFrame:
    """Per chapter: exact count, maximum and long stays; approximate median and 90th percentile."""
    return silver.groupBy("chapter").agg(
        F.count(F.lit(1)).alias("admissions"),
        _approx(0.5).alias("p50"),
        _approx(0.9).alias("p90"),
        F.max("stay_days").alias("max_stay"),
        _long_stays(),
    )
