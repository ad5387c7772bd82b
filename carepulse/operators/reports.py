"""Reports over the gold tables: rankings, top-k lists, pivots and look-ups.

Every function takes already built gold tables (one row per municipality,
chapter, month or chapter cell) and returns a small report; ties are
always broken by an ascending key so the output is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.display import grouped_thousands, month_name, month_short
from carepulse.functions.rounding import ratio_half_up
from carepulse.operators.ranking import asc, desc_nulls_last, numbered, top_n

INDICATOR_COLUMNS = [
    "municipality_id",
    "admissions",
    "avg_stay_days",
    "facilities",
    "beds",
    "public_beds",
    "pressure",
    "public_bed_share",
]


def month_totals(by_month: DataFrame) -> DataFrame:
    """Admissions per period_month text summed over chapters and years."""
    return by_month.groupBy("period_month").agg(F.sum("admissions").cast("long").alias("admissions"))


def chapter_month_pivot(summary: DataFrame, by_month: DataFrame, months: list[str], n: int = 10) -> DataFrame:
    """The n largest chapters with their admissions per scoped month as columns (NULL when absent)."""
    top = top_n(summary, [desc_nulls_last("admissions"), asc("chapter")], n, ["chapter"])
    cells = by_month.filter(F.col("period_month").isin(months)).join(top.select("chapter"), "chapter")
    pivot = cells.groupBy("chapter").pivot("period_month", months).agg(F.sum("admissions").cast("long"))
    out = top.join(pivot, "chapter", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "chapter",
        *[F.col(m).cast("long").alias(f"m{m}") for m in months],
    ).orderBy("rank")


def pressure_ranking(indicator: DataFrame) -> DataFrame:
    """Every municipality by pressure, highest first, NULL pressures last."""
    return numbered(indicator, [desc_nulls_last("pressure"), asc("municipality_id")], INDICATOR_COLUMNS)


def top_pressure(indicator: DataFrame, n: int = 15) -> DataFrame:
    """The n municipalities with the most admissions per bed."""
    return top_n(
        indicator.filter(F.col("pressure").isNotNull()),
        [desc_nulls_last("pressure"), asc("municipality_id")],
        n,
        ["municipality_id", "admissions", "beds", "pressure"],
    )


def top_chapters(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n chapters with the most admissions."""
    return top_n(
        summary,
        [desc_nulls_last("admissions"), asc("chapter")],
        n,
        ["chapter", "admissions", "avg_stay_days", "avg_amount"],
    )


def longest_stay_chapters(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n chapters with the longest (rounded) mean stay."""
    return top_n(
        summary, [desc_nulls_last("avg_stay_days"), asc("chapter")], n, ["chapter", "avg_stay_days", "admissions"]
    )


def longest_stay_municipalities(indicator: DataFrame, n: int = 15, min_admissions: int = 30) -> DataFrame:
    """The n municipalities with the longest mean stay among those with enough admissions."""
    return top_n(
        indicator.filter(F.col("admissions") >= min_admissions),
        [desc_nulls_last("avg_stay_days"), asc("municipality_id")],
        n,
        ["municipality_id", "avg_stay_days", "admissions"],
    )


def largest_chapters(summary: DataFrame, n: int) -> DataFrame:
    """The n chapters with the most admissions as (chapter_rank, chapter)."""
    return top_n(summary, [desc_nulls_last("admissions"), asc("chapter")], n, ["chapter"], name="chapter_rank")


def chapter_concentration(
    summary: DataFrame, by_municipality: DataFrame, n: int = 8, chapter: str | None = None
) -> DataFrame:
    """The n municipalities with the most admissions of a chapter, by default the largest one."""
    if chapter is None:
        cells = by_municipality.join(largest_chapters(summary, 1).select("chapter"), "chapter")
    else:
        cells = by_municipality.filter(F.col("chapter") == chapter)
    return top_n(
        cells,
        [desc_nulls_last("admissions"), asc("municipality_id")],
        n,
        ["chapter", "municipality_id", "municipality_name", "admissions"],
    )


def top_municipality_per_chapter(summary: DataFrame, by_municipality: DataFrame, n: int = 5) -> DataFrame:
    """For each of the n largest chapters, its largest municipality cell (ties to the smallest id)."""
    chapters = largest_chapters(summary, n)
    best = by_municipality.groupBy("chapter").agg(
        F.min(
            F.struct(
                (-F.col("admissions")).alias("neg"),
                F.col("municipality_id").alias("municipality_id"),
                F.col("municipality_name").alias("municipality_name"),
            )
        ).alias("best")
    )
    return (
        chapters.join(best, "chapter")
        .select(
            F.col("chapter_rank").cast("int").alias("chapter_rank"),
            "chapter",
            F.col("best.municipality_id").alias("municipality_id"),
            F.col("best.municipality_name").alias("municipality_name"),
            (-F.col("best.neg")).cast("long").alias("admissions"),
        )
        .orderBy("chapter_rank")
    )


def top_per_capita(model_base: DataFrame, n: int = 15) -> DataFrame:
    """The n municipalities with capacity that have the most admissions per 1,000 residents."""
    return top_n(
        model_base.filter(F.col("admissions_per_1000").isNotNull()),
        [desc_nulls_last("admissions_per_1000"), asc("municipality_id")],
        n,
        ["municipality_id", "municipality_name", "admissions", "population", "admissions_per_1000"],
    )


def top_per_capita_served(extended: DataFrame, population_rows: DataFrame, n: int = 10) -> DataFrame:
    """The n municipalities, capacity or not, with the most admissions per 1,000 residents."""
    pop = population_rows.select(
        F.col("codigo_municipio").cast("int").alias("municipality_id"),
        F.col("nome_municipio").alias("pop_name"),
        F.col("populacao_estimada").cast("long").alias("pop"),
    )
    joined = extended.select("municipality_id", "admissions").join(pop, "municipality_id").select(
        "municipality_id",
        F.col("pop_name").alias("municipality_name"),
        "admissions",
        F.col("pop").alias("population"),
        ratio_half_up(F.col("admissions") * 1000, F.col("pop"), 2).alias("admissions_per_1000"),
    )
    return top_n(
        joined,
        [desc_nulls_last("admissions_per_1000"), asc("municipality_id")],
        n,
        ["municipality_id", "municipality_name", "admissions", "population", "admissions_per_1000"],
    )


def pressure_detail(extended: DataFrame, n: int = 15) -> DataFrame:
    """The n most pressured municipalities with their dominant cause and mean stay, as a note."""
    rows = extended.filter(
        F.col("pressure").isNotNull()
        & F.col("dominant_chapter").isNotNull()
        & F.col("dominant_share").isNotNull()
        & F.col("avg_stay_days").isNotNull()
    )
    # Half-to-even on the exact decimal value, not on a binary double.
    share_pct = F.bround(F.col("dominant_share").cast("decimal(12,3)") * 100, 0).cast("long")
    stay = F.bround(F.col("avg_stay_days").cast("decimal(20,1)"), 0).cast("long")
    labelled = rows.select(
        "municipality_id",
        F.coalesce(F.col("municipality_name"), F.col("municipality_id").cast("string")).alias("label"),
        "pressure",
        "dominant_chapter",
        "dominant_share",
        "avg_stay_days",
        F.format_string("%s (%d%%) · %dd de permanência", F.col("dominant_chapter"), share_pct, stay).alias("note"),
    )
    return top_n(
        labelled,
        [desc_nulls_last("pressure"), asc("municipality_id")],
        n,
        ["municipality_id", "label", "pressure", "dominant_chapter", "dominant_share", "avg_stay_days", "note"],
    )


def top_cells(by_municipality: DataFrame, n: int = 5) -> DataFrame:
    """The n largest chapter-by-municipality cells."""
    return top_n(
        by_municipality,
        [desc_nulls_last("admissions"), asc("chapter"), asc("municipality_id")],
        n,
        ["chapter", "municipality_id", "municipality_name", "admissions"],
    )


def public_share_ranking(indicator: DataFrame) -> DataFrame:
    """Every municipality by public-bed share, highest first, NULLs last."""
    return numbered(
        indicator,
        [desc_nulls_last("public_bed_share"), asc("municipality_id")],
        ["municipality_id", "public_bed_share", "public_beds", "beds", "pressure"],
    )


def municipality_card(extended: DataFrame) -> DataFrame:
    """One card per municipality name: the row with the highest pressure, then the smallest id."""
    named = extended.filter(F.col("municipality_name").isNotNull())
    pick = F.min(
        F.struct(
            F.col("pressure").isNull().alias("no_pressure"),
            (-F.col("pressure")).alias("neg_pressure"),
            F.col("municipality_id").alias("municipality_id"),
            F.col("public_bed_share").alias("public_bed_share"),
            F.col("avg_stay_days").alias("avg_stay_days"),
            F.col("dominant_chapter").alias("dominant_chapter"),
            F.col("dominant_share").alias("dominant_share"),
            F.col("pressure").alias("pressure"),
        )
    )
    return named.groupBy("municipality_name").agg(pick.alias("c")).select(
        "municipality_name",
        F.col("c.municipality_id").alias("municipality_id"),
        F.col("c.pressure").alias("pressure"),
        F.col("c.public_bed_share").alias("public_bed_share"),
        F.col("c.avg_stay_days").alias("avg_stay_days"),
        F.col("c.dominant_chapter").alias("dominant_chapter"),
        F.col("c.dominant_share").alias("dominant_share"),
    )


def capacity_report(extended: DataFrame, directory: DataFrame) -> DataFrame:
    """Every municipality found in the directory with its indicators, most pressured first."""
    joined = extended.drop("municipality_name").join(
        directory.select("municipality_id", F.col("name").alias("municipality_name")), "municipality_id"
    )
    return numbered(
        joined,
        [desc_nulls_last("pressure"), asc("municipality_id"), asc("municipality_name")],
        [
            "municipality_id",
            "municipality_name",
            "admissions",
            "avg_stay_days",
            "facilities",
            "beds",
            "public_beds",
            "pressure",
            "public_bed_share",
            "dominant_chapter",
            "dominant_share",
        ],
    )


def chapter_report(summary: DataFrame) -> DataFrame:
    """Admissions and mean stay per chapter, largest first."""
    return numbered(
        summary, [desc_nulls_last("admissions"), asc("chapter")], ["chapter", "admissions", "avg_stay_days"]
    )


def chapter_month_report(by_month: DataFrame) -> DataFrame:
    """Admissions per chapter and month, ordered by month, chapter, then year."""
    return numbered(
        by_month,
        [asc("period_month"), asc("chapter"), asc("period_year")],
        ["chapter", "period_month", "admissions"],
    )


def chapter_geography_report(by_municipality: DataFrame, directory: DataFrame, chapter: str | None = None) -> DataFrame:
    """Admissions per chapter and municipality with directory names, optionally for one chapter."""
    cells = by_municipality if chapter is None else by_municipality.filter(F.col("chapter") == chapter)
    joined = cells.drop("municipality_name").join(
        directory.select("municipality_id", F.col("name").alias("municipality_name")), "municipality_id"
    )
    return numbered(
        joined,
        [desc_nulls_last("admissions"), asc("chapter"), asc("municipality_id"), asc("municipality_name")],
        ["chapter", "municipality_id", "municipality_name", "admissions"],
    )


def municipality_labels(extended: DataFrame, directory: DataFrame) -> DataFrame:
    """A readable label per municipality: population name, else directory name, else the code."""
    names = directory.groupBy("municipality_id").agg(F.min("name").alias("directory_name"))
    return extended.select("municipality_id", "municipality_name").join(names, "municipality_id", "left").select(
        "municipality_id",
        "municipality_name",
        "directory_name",
        F.coalesce("municipality_name", "directory_name", F.col("municipality_id").cast("string")).alias("label"),
    )


def distinct_chapters(summary: DataFrame) -> DataFrame:
    """The sorted list of chapters present."""
    return numbered(summary.select("chapter").distinct(), [asc("chapter")], ["chapter"])


def distinct_municipality_names(extended: DataFrame) -> DataFrame:
    """The sorted list of municipality names in the flagship table."""
    names = extended.filter(F.col("municipality_name").isNotNull()).select("municipality_name").distinct()
    return numbered(names, [asc("municipality_name")], ["municipality_name"])


def seasonality_display(seasonality: DataFrame) -> DataFrame:
    """The monthly seasonality table with Portuguese month names and grouped counts, in time order."""
    return numbered(
        seasonality.select(
            "period_year",
            "period_month",
            "admissions",
            "year_month",
            month_name("period_month").alias("month_name"),
            month_short("period_month").alias("month_short"),
            grouped_thousands("admissions").alias("admissions_text"),
        ),
        [asc("year_month"), asc("period_year"), asc("period_month")],
        ["period_year", "period_month", "admissions", "month_name", "month_short", "admissions_text"],
    )


def chapter_month_selection(by_month: DataFrame, chapters: list[str] | None = None) -> DataFrame:
    """Admissions of the chosen chapters per month (NULL keeps every chapter, [] keeps none)."""
    cells = by_month if chapters is None else by_month.filter(F.col("chapter").isin(chapters))
    return cells.groupBy("chapter", "period_month").agg(F.sum("admissions").cast("long").alias("admissions")).select(
        "chapter", "period_month", month_name("period_month").alias("month_name"), "admissions"
    )


def preview_rows(table: DataFrame, n: int = 5) -> DataFrame:
    """A few rows of a table, all columns, to inspect it."""
    return table.limit(n)


def population_join_coverage(extended: DataFrame) -> DataFrame:
    """How many flagship rows found a population row, and the share."""
    return extended.agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count("population").alias("matched"),
    ).select(
        "municipalities",
        "matched",
        F.when(F.col("municipalities") > 0, F.col("matched") / F.col("municipalities")).alias("share"),
    )


def model_base(extended: DataFrame) -> DataFrame:
    """Flagship rows with bed capacity (beds and pressure both known)."""
    return extended.filter(F.col("beds").isNotNull() & F.col("pressure").isNotNull())
