"""Gold tables: volume, capacity, pressure, chapters and seasonality.

The admissions are first reduced to cells (one row per competence month,
chapter, municipality and facility with exact integer sums); every
admission-based gold table is an exact re-aggregation of those cells.
Spark's hash aggregate combines partially on the map side, so a
municipality that holds a large share of the admissions is reduced inside
each input task before the shuffle and never concentrates raw rows in one
task.
Joins are left to the optimizer: with adaptive execution on, Spark
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise shuffles both sides on the municipality key.

``within`` names columns, such as the state, that keep several independent
analyses apart in one table: each value gets the rows it would get alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import mean_micros_half_up, micros, micros_to_double, ratio_half_up


def year_month(year: str = "period_year", month: str = "period_month"):
    """period_year * 100 + period_month, read as integers."""
    y = F.col(year).try_cast("int")
    m = F.col(month).try_cast("int")
    return (y * 100 + m).alias("year_month")


CELL_KEYS = ["period_year", "period_month", "chapter", "municipality_id", "facility_id"]


def admission_cells(silver: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The admissions reduced to one row per competence month, chapter, municipality and facility.

    Each cell keeps exact integer sums (row count, stay and age totals with
    their non-NULL counts, amount total in micro-units), so every gold table
    is an exact re-aggregation of the cells. The cells are far fewer than the
    admissions and are built in one pass with map-side partial aggregation:
    a municipality or facility holding a large share of the admissions is
    combined inside each input task and never concentrates raw rows in one
    task. A job that builds several tables from the cells stores them first:
    each branch of a plan would otherwise scan the admissions again.
    """
    return silver.groupBy(*within, *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum(F.col("stay_days").cast("long")).alias("stay_sum"),
        F.count("stay_days").alias("stay_n"),
        F.sum(F.col("age").cast("long")).alias("age_sum"),
        F.count("age").alias("age_n"),
        F.sum(micros("amount")).cast("decimal(38,0)").alias("amount_micros"),
        F.count(micros("amount")).alias("amount_n"),
    )


def _admissions():
    return F.sum("admissions").cast("long").alias("admissions")


def _mean_stay():
    return ratio_half_up(F.sum("stay_sum"), F.sum("stay_n"), 1).alias("avg_stay_days")


def _mean_amount():
    return mean_micros_half_up(F.sum("amount_micros"), F.sum("amount_n"), 2).alias("avg_amount")


def monthly_seasonality(cells: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Admissions, mean stay and amounts per competence month."""
    return cells.groupBy(*within, "period_year", "period_month").agg(
        _admissions(),
        _mean_stay(),
        _mean_amount(),
        micros_to_double(F.sum("amount_micros")).alias("total_amount"),
    ).select(
        *within, "period_year", "period_month", "admissions", "avg_stay_days", "avg_amount", "total_amount", year_month()
    )


def municipality_volume(cells: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Volume, mean stay, age, amount and distinct facilities per treating municipality."""
    return (
        cells.filter(F.col("municipality_id").isNotNull())
        .groupBy(*within, "municipality_id")
        .agg(
            _admissions(),
            _mean_stay(),
            ratio_half_up(F.sum("age_sum"), F.sum("age_n"), 1).alias("avg_age"),
            _mean_amount(),
            F.countDistinct("facility_id").alias("facilities"),
        )
    )


def municipality_capacity(capacity: DataFrame, bridge: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Facility beds summed into every municipality where the facility treats patients."""
    joined = capacity.filter(F.col("facility_id").isNotNull()).join(bridge, [*within, "facility_id"])
    return joined.groupBy(*within, "municipality_id").agg(
        F.sum("beds").alias("beds"),
        F.sum("public_beds").alias("public_beds"),
        F.sum("icu_beds").alias("icu_beds"),
        F.countDistinct("facility_id").alias("facilities_with_capacity"),
    )


def capacity_indicator(volume: DataFrame, capacity: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Admissions per bed and public-bed share for every treating municipality."""
    keys = [*within, "municipality_id"]
    joined = volume.join(capacity.select(*keys, "beds", "public_beds"), keys, "left")
    return joined.select(
        *keys,
        "admissions",
        "avg_stay_days",
        "facilities",
        "beds",
        "public_beds",
        ratio_half_up(F.col("admissions"), F.col("beds"), 2).alias("pressure"),
        F.when(F.col("public_beds").isNotNull(), ratio_half_up(F.col("public_beds"), F.col("beds"), 3))
        .alias("public_bed_share"),
    )


def chapter_summary(cells: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Admissions, mean stay and mean amount per diagnosis chapter."""
    return cells.groupBy(*within, "chapter").agg(_admissions(), _mean_stay(), _mean_amount())


def population_names(population: DataFrame | None) -> DataFrame | None:
    """One (municipality_id, name, population) row per code of the fixed-size population table."""
    if population is None:
        return None
    return population.groupBy(F.col("codigo_municipio").cast("int").alias("municipality_id")).agg(
        F.min("nome_municipio").alias("municipality_name"),
        F.min("populacao_estimada").cast("long").alias("population"),
    )


def chapter_by_municipality(
    cells: DataFrame, population: DataFrame | None, within: tuple[str, ...] = ()
) -> DataFrame:
    """Admissions per chapter and treating municipality, named from the population table."""
    known = cells.filter(F.col("municipality_id").isNotNull())
    counts = known.groupBy(*within, "chapter", "municipality_id").agg(_admissions())
    names = population_names(population)
    if names is None:
        return counts.withColumn("municipality_name", F.lit(None).cast("string"))
    return counts.join(names.select("municipality_id", "municipality_name"), "municipality_id", "left").select(
        *within, "chapter", "municipality_id", "admissions", "municipality_name"
    )


def chapter_by_month(cells: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Admissions per chapter and competence month."""
    return (
        cells.groupBy(*within, "chapter", "period_year", "period_month")
        .agg(_admissions())
        .select(*within, "chapter", "period_year", "period_month", "admissions", year_month())
    )


def dominant_chapter(by_municipality: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The leading chapter of each municipality (ties to the smallest label) and its share.

    One aggregation: the minimum of (-admissions, chapter) is the largest
    cell with the smallest label among ties, so no window sort is needed.
    """
    best = F.min(F.struct((-F.col("admissions")).alias("neg"), F.col("chapter").alias("chapter")))
    agg = by_municipality.groupBy(*within, "municipality_id").agg(
        best.alias("best"), F.sum("admissions").alias("total")
    )
    return agg.select(
        *within,
        "municipality_id",
        F.col("best.chapter").alias("dominant_chapter"),
        ratio_half_up(-F.col("best.neg"), F.col("total"), 3).alias("dominant_share"),
    )


def extended_indicator(
    indicator: DataFrame, dominant: DataFrame, population: DataFrame | None, within: tuple[str, ...] = ()
) -> DataFrame:
    """Flagship table: pressure, dominant cause and admissions per 1,000 residents per municipality."""
    out = indicator.join(dominant, [*within, "municipality_id"], "left")
    names = population_names(population)
    if names is None:
        out = out.withColumn("municipality_name", F.lit(None).cast("string")).withColumn(
            "population", F.lit(None).cast("long")
        )
    else:
        out = out.join(names, "municipality_id", "left")
    return out.select(
        *within,
        "municipality_id",
        "admissions",
        "avg_stay_days",
        "facilities",
        "beds",
        "public_beds",
        "pressure",
        "public_bed_share",
        "dominant_chapter",
        "dominant_share",
        "municipality_name",
        F.col("population").cast("long").alias("population"),
        ratio_half_up(F.col("admissions") * 1000, F.col("population"), 2).alias("admissions_per_1000"),
    )


def facility_pressure(cells: DataFrame, capacity: DataFrame) -> DataFrame:
    """Admissions per bed for every facility with beds, with names and mean stay.

    The admissions are reduced to one row per facility before the join, so
    the join only ever sees facility-sized inputs.
    """
    counts = cells.filter(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(_admissions(), _mean_stay())
    beds = capacity.filter(F.col("facility_id").isNotNull() & (F.col("beds") > 0)).select(
        "facility_id", "facility_name", "municipality_name", "beds", "public_beds"
    )
    return counts.join(beds, "facility_id").select(
        "facility_id",
        "admissions",
        "avg_stay_days",
        "facility_name",
        "municipality_name",
        "beds",
        "public_beds",
        ratio_half_up(F.col("admissions"), F.col("beds"), 2).alias("pressure"),
    )


def directory_codes(directory: DataFrame) -> DataFrame:
    """Distinct (6-digit municipality code, name) pairs of the national directory."""
    code = F.col("codigo_ibge").cast("long").cast("string").substr(1, 6).try_cast("int")
    return directory.select(code.alias("municipality_id"), F.col("nome").alias("name")).distinct()
