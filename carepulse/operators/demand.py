"""What drives demand: resubmitted amounts, growth over the year, avoidable causes and the mix of patients."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import micros, micros_to_double, ratio_half_up
from carepulse.operators.gold import population_names

# ICD-10 codes of conditions that good primary care keeps out of hospital; ranges include both ends.
AVOIDABLE_CODES = """
A00-A09 A15-A19 A33-A37 A46 A50-A53 A95 B05-B06 B16 B26 B50-B54 B77 D50 E10-E14 E40-E46 E50-E64 E86 G000 G40-G41
G45-G46 H66 I00-I02 I10-I11 I20 I50 I63-I67 I69 J00-J03 J06 J13-J14 J153-J154 J158-J159 J181 J20-J21 J31 J40-J47 J81
K25-K28 K920-K922 L01-L04 L08 N10-N12 N30 N34 N390 N70-N73 N75-N76 O23 P350
"""


def resubmission_report(admissions: DataFrame) -> DataFrame:
    """Per competence month, all admissions and those whose authorisation has another amount earlier or later.

    `admissions` are valid admissions with their authorisation `N_AIH`. A row is resubmitted if the same authorisation
    has a different amount in an earlier month, and superseded if it has one in a later month. Repeated rows count each.
    Equal amounts of an authorisation and month are added up first, so that the frames run over few rows.
    """
    month = (F.col("period_year").cast("int") * 12 + F.col("period_month").cast("int")).alias("month")
    amounts = admissions.groupBy("N_AIH", "period_year", "period_month", month, "amount").agg(F.count("*").alias("n"))
    order = Window.partitionBy("N_AIH").orderBy("month")

    def differs(frame) -> Column:
        return F.coalesce((F.min("amount").over(frame) != F.col("amount")) | (F.max("amount").over(frame) != F.col("amount")), F.lit(False))

    amounts = amounts.withColumns(
        {
            "resubmitted": differs(order.rangeBetween(Window.unboundedPreceding, -1)),
            "superseded": differs(order.rangeBetween(1, Window.unboundedFollowing)),
        }
    )

    def totals(chosen: Column, count: str, amount: str) -> list[Column]:
        units = F.when(chosen, micros("amount") * F.col("n").cast("decimal(20,0)"))
        total = F.coalesce(F.sum(units.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        return [F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).cast("long").alias(count), micros_to_double(total).alias(amount)]

    return amounts.groupBy("period_year", "period_month").agg(
        *totals(F.lit(True), "admissions", "total_amount"),
        *totals(F.col("resubmitted"), "resubmitted", "resubmitted_amount"),
        *totals(F.col("superseded"), "superseded", "superseded_amount"),
    )


def demand_growth(cells: DataFrame) -> DataFrame:
    """The trend of monthly admissions per municipality and chapter, and per municipality with a NULL chapter.

    `monthly_change` is the least-squares slope on the number of the month, `growth_rate` that slope divided by the mean
    month. Months in which no municipality has an admission are gaps; in others a group without admissions has 0. Both
    figures follow from two whole-numbered sums per group, so that the total of a municipality is a sum over its
    chapters, and are rounded from exact fractions. They are NULL when fewer than two months have admissions.
    """
    cells = cells.filter(F.col("municipality_id").isNotNull()).withColumn("month", F.col("period_month").cast("int"))
    # at most twelve months of one year
    months = [r.month for r in cells.select("month").distinct().collect()]
    k, first, second = len(months), sum(months), sum(m * m for m in months)
    sums = cells.groupBy("municipality_id", "chapter").agg(
        F.sum("admissions").alias("n"), F.sum(F.col("admissions") * F.col("month")).alias("weighted")
    )
    groups = sums.groupingSets([["municipality_id", "chapter"], ["municipality_id"]], "municipality_id", "chapter").agg(
        F.sum("n").cast("long").alias("admissions"), F.sum("weighted").alias("weighted")
    )
    above, below = k * F.col("weighted") - first * F.col("admissions"), F.lit(k * second - first * first)
    return groups.select(
        "municipality_id",
        "chapter",
        "admissions",
        ratio_half_up(above, below, 2).alias("monthly_change"),
        ratio_half_up(above * k, below * F.col("admissions"), 3).alias("growth_rate"),
    )


def code_prefixes(ranges: str) -> list[str]:
    """All codes of a text of codes and inclusive ranges of codes: `A08-A10` gives A08, A09 and A10."""
    codes = []
    for first, last in re.findall(r"(\w+)(?:-(\w+))?", ranges):
        letter, digits = first[0], first[1:]
        codes += [f"{letter}{k:0{len(digits)}d}" for k in range(int(digits), int((last or first)[1:]) + 1)]
    return codes


def has_prefix(code: Column | str, prefixes: list[str]) -> Column:
    """Whether a code, upper-cased but not trimmed, starts with one of the prefixes; one hashed look-up for each length."""
    code = F.upper(F.col(code) if isinstance(code, str) else code)
    found = F.lit(False)
    for length in sorted({len(x) for x in prefixes}):
        found = found | code.substr(1, length).isin([x for x in prefixes if len(x) == length])
    return F.coalesce(found, F.lit(False))


def avoidable_admissions(admissions: DataFrame, population: DataFrame | None, codes: str = AVOIDABLE_CODES) -> DataFrame:
    """Per home municipality, all admissions and those that good primary care could have avoided."""
    known = admissions.filter(F.col("residence_municipality_id").isNotNull())
    counts = known.groupBy("residence_municipality_id").agg(
        F.count("*").alias("admissions"), F.count(F.when(has_prefix("diagnosis", code_prefixes(codes)), 1)).alias("avoidable")
    )
    names = population_names(population)
    if names is None:
        counts = counts.withColumn("population", F.lit(None).cast("long"))
    else:
        names = names.select(F.col("municipality_id").alias("residence_municipality_id"), "population")
        counts = counts.join(names, "residence_municipality_id", "left")
    return counts.select(
        "residence_municipality_id",
        "admissions",
        "avoidable",
        ratio_half_up(F.col("avoidable"), F.col("admissions"), 3).alias("avoidable_share"),
        "population",
        ratio_half_up(F.col("avoidable") * 1000, F.col("population"), 2).alias("avoidable_per_1000"),
    )


def case_mix_stay(admissions: DataFrame) -> DataFrame:
    """Per facility, its bed days and those expected if each patient stayed as long as patients alike do on average.

    Patients are alike in chapter, sex and decade of age. The admissions are added up per facility and kind of patient
    before the means of all facilities are joined, so a large facility is never one task's work.
    """
    kind = ["chapter", "sex", "decade"]
    kinds = admissions.withColumn("decade", F.floor(F.col("age") / 10)).groupBy("facility_id", *kind)
    kinds = kinds.agg(F.count("*").alias("n"), F.sum(F.col("stay_days").cast("long")).alias("days"))
    alike = Window.partitionBy(*kind)
    expected = F.col("n") * (F.sum("days").over(alike) / F.sum("n").over(alike))
    found = kinds.withColumn("expected", expected).filter(F.col("facility_id").isNotNull()).groupBy("facility_id")
    found = found.agg(F.sum("n").alias("admissions"), F.sum("days").alias("stay_days"), F.sum("expected").alias("expected_days"))
    return found.withColumn("stay_ratio", F.when(F.col("expected_days") != 0, F.col("stay_days") / F.col("expected_days")))
