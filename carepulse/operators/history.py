"""History of the facility registry: one row for each time that a facility's entry changed, over all crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.registry import RECORD, facility_registry, page_records

ATTRIBUTES = ["trade_name", "municipality_id", "district", "has_inpatient_care", "has_surgery", "latitude", "longitude"]
#: Where a record stands among all records of its facility.
ORDER = ["fetched_at", "crawl_id", "page_no", "position"]
HISTORY_COLUMNS = ["facility_id", "version", *ATTRIBUTES, "valid_from", "valid_to"]


def dated_records(pages: DataFrame) -> DataFrame:
    """Every facility record of every landed page with the time and place at which it was found."""
    found = pages.select("fetched_at", "crawl_id", "page_no", F.posexplode(page_records(F.col("body"), RECORD)).alias("position", "r"))
    flat = facility_registry(found.select("fetched_at", "page_no", "position", "crawl_id", "r.*"), ("fetched_at", "page_no", "position"))
    return flat.filter(F.col("facility_id").isNotNull())


def registry_versions(records: DataFrame) -> DataFrame:
    """Successive records of a facility with equal attributes as one version, numbered from the oldest.

    NULL equals only NULL, and a return to earlier values is a new version. Each version keeps the place of its first
    record, so that later records can be added by `extended_versions`.
    """
    order = Window.partitionBy("facility_id").orderBy(*ORDER)
    entry = F.struct(*ATTRIBUTES)
    changes = records.withColumn("before", F.lag(entry).over(order)).filter(~F.col("before").eqNullSafe(entry))
    return changes.select(
        "facility_id",
        F.row_number().over(order).alias("version"),
        *ATTRIBUTES,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        *ORDER[1:],
    )


def extended_versions(versions: DataFrame, records: DataFrame) -> DataFrame:
    """The versions with further records worked in.

    A version stands for all of its records, so records that it already covers change nothing, and newer ones extend
    the history as if all had been read at once. Records that are older than the history and new to it are put in their
    place too, but the return to the earlier values then dates from the next stored change; read all pages again to
    have it exact.
    """
    first = versions.select(F.col("valid_from").alias("fetched_at"), *ORDER[1:], "facility_id", *ATTRIBUTES)
    return registry_versions(first.unionByName(records))
