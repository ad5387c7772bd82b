"""Hospital service areas: municipalities grouped by where their residents are treated, with each area's demand and beds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import ratio_half_up
from carepulse.operators.components import connected_components


def treatment_flow(silver: DataFrame) -> DataFrame:
    """Admissions per (home, treating municipality) pair, both known."""
    known = silver.filter(F.col("residence_municipality_id").isNotNull() & F.col("municipality_id").isNotNull())
    return known.groupBy("residence_municipality_id", "municipality_id").agg(F.count(F.lit(1)).alias("admissions"))


def municipality_areas(flow: DataFrame) -> DataFrame:
    """The area of every municipality in ``flow``, as (municipality_id, area_id).

    A home municipality belongs with the one that treats most of its residents (ties to the smaller code), and so with
    all that are tied to either. An area bears the code of its municipality that treats the most patients, wherever
    they live.
    """
    busiest = F.min(F.struct((-F.col("admissions")).alias("less"), "municipality_id"))["municipality_id"]
    links = flow.groupBy("residence_municipality_id").agg(busiest.alias("municipality_id"))
    roots = connected_components(links, "residence_municipality_id", "municipality_id")

    sides = flow.select("municipality_id", "admissions").union(flow.select("residence_municipality_id", F.lit(0)))
    treated = sides.groupBy("municipality_id").agg(F.sum("admissions").alias("admissions"))
    placed = treated.join(roots, F.col("municipality_id") == F.col("node"), "left")
    placed = placed.select("municipality_id", "admissions", F.coalesce("root", "municipality_id").alias("root"))
    named = placed.groupBy("root").agg(busiest.alias("area_id"))
    return placed.join(named, "root").select("municipality_id", "area_id")


def service_areas(flow: DataFrame, areas: DataFrame, capacity: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per area: its municipalities, its residents' admissions, the share treated within it, its beds and their pressure.

    ``bridge`` places the facilities of ``capacity`` in municipalities; one that is placed in several of an area counts
    once there. An area without any known bed count has NULL beds.
    """
    home = areas.select(F.col("municipality_id").alias("residence_municipality_id"), "area_id")
    treating = areas.select("municipality_id", F.col("area_id").alias("treating_area_id"))
    inside = F.when(F.col("area_id") == F.col("treating_area_id"), F.col("admissions")).otherwise(0)
    demand = flow.join(home, "residence_municipality_id").join(treating, "municipality_id")
    demand = demand.groupBy("area_id").agg(F.sum("admissions").alias("admissions"), F.sum(inside).alias("inside"))

    facilities = bridge.join(areas, "municipality_id").select("area_id", "facility_id").distinct()
    beds = facilities.join(capacity, "facility_id").groupBy("area_id").agg(F.sum("beds").alias("beds"))

    sizes = areas.groupBy("area_id").agg(F.count(F.lit(1)).alias("municipalities"))
    found = sizes.join(demand, "area_id", "left").join(beds, "area_id", "left").fillna(0, ["admissions"])
    return found.select(
        "area_id",
        "municipalities",
        "admissions",
        ratio_half_up(F.col("inside"), F.col("admissions"), 3).alias("inside_share"),
        "beds",
        ratio_half_up(F.col("admissions"), F.col("beds"), 2).alias("pressure"),
    )
