"""How the facility registry covers the facilities of the bed snapshots.

The registry lists a facility once per crawl; its flags are folded per
facility first (a facility has inpatient care or surgery if any crawl says
so), which leaves both sides keyed by facility id. The full outer join then
runs on two tables already partitioned by that key, and the summary is one
global aggregate whose partial sums are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import ratio_half_up


def registry_facilities(registry: DataFrame) -> DataFrame:
    """One row per registry facility id with its flags folded over every crawl that lists it."""
    return (
        registry.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            (F.max("has_inpatient_care") == 1).alias("has_inpatient_care"),
            (F.max("has_surgery") == 1).alias("has_surgery"),
        )
    )


def registry_capacity_match(capacity: DataFrame, registry: DataFrame) -> DataFrame:
    """One summary row: facilities with bed snapshots matched to the registry, and the beds they hold.

    ``capacity`` is the per-facility bed table, ``registry`` the silver
    registry records. Bed shares are of all averaged beds of facilities with
    a known id; a flag counted as set only when the registry says 1.
    """
    beds = capacity.filter(F.col("facility_id").isNotNull()).select(
        F.col("facility_id").cast("long").alias("facility_id"), "beds", F.lit(True).alias("has_beds")
    )
    listed = registry_facilities(registry).withColumn("listed", F.lit(True))
    both = beds.join(listed, "facility_id", "full_outer")

    def beds_where(cond):
        return F.sum(F.when(cond, F.col("beds"))).cast("long")

    has_beds = F.col("has_beds").isNotNull()
    listed_col = F.col("listed").isNotNull()
    out = both.agg(
        F.count(F.when(has_beds, 1)).alias("facilities"),
        F.count(F.when(has_beds & listed_col, 1)).alias("matched_facilities"),
        F.count(F.when(listed_col & ~has_beds, 1)).alias("registry_without_beds"),
        F.coalesce(beds_where(has_beds), F.lit(0).cast("long")).alias("beds"),
        F.coalesce(beds_where(has_beds & listed_col), F.lit(0).cast("long")).alias("matched_beds"),
        F.coalesce(beds_where(F.col("has_inpatient_care")), F.lit(0).cast("long")).alias("inpatient_beds"),
        F.coalesce(beds_where(F.col("has_surgery")), F.lit(0).cast("long")).alias("surgery_beds"),
    )
    return out.select(
        "facilities",
        "matched_facilities",
        "registry_without_beds",
        "beds",
        "matched_beds",
        "inpatient_beds",
        "surgery_beds",
        ratio_half_up(F.col("matched_beds"), F.col("beds"), 4).alias("matched_bed_share"),
        ratio_half_up(F.col("inpatient_beds"), F.col("beds"), 4).alias("inpatient_bed_share"),
        ratio_half_up(F.col("surgery_beds"), F.col("beds"), 4).alias("surgery_bed_share"),
    )
