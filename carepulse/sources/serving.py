"""Serving files: headed CSV exports of the gold tables and their read-back.

Each table is exported as one CSV file with a header line, columns in the
declared order. Reading back binds columns by header: the header must name
exactly the declared columns in that order (case aside), so a file with
swapped or shifted columns fails instead of being mislabelled.
"""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column names and types of every exported table.
SERVING_SCHEMAS = {
    "monthly_seasonality": "period_year string, period_month string, admissions bigint, avg_stay_days double, "
    "avg_amount double, total_amount double, year_month int",
    "capacity_indicator": "municipality_id int, admissions bigint, avg_stay_days double, facilities bigint, "
    "beds bigint, public_beds bigint, pressure double, public_bed_share double",
    "extended_indicator": "municipality_id int, admissions bigint, avg_stay_days double, facilities bigint, "
    "beds bigint, public_beds bigint, pressure double, public_bed_share double, dominant_chapter string, "
    "dominant_share double, municipality_name string, population bigint, admissions_per_1000 double",
    "chapter_summary": "chapter string, admissions bigint, avg_stay_days double, avg_amount double",
    "chapter_by_municipality": "chapter string, municipality_id int, admissions bigint, municipality_name string",
    "chapter_by_month": "chapter string, period_year string, period_month string, admissions bigint, year_month int",
    "model_base": "municipality_id int, admissions bigint, avg_stay_days double, facilities bigint, beds bigint, "
    "public_beds bigint, pressure double, public_bed_share double, dominant_chapter string, dominant_share double, "
    "municipality_name string, population bigint, admissions_per_1000 double",
    "cluster_facilities": "facility_id int, admissions bigint, avg_stay_days double, facility_name string, "
    "municipality_name string, beds bigint, public_beds bigint, pressure double, cluster int, profile_rank int, "
    "profile string",
    "municipality_volume": "municipality_id int, admissions bigint, avg_stay_days double, avg_age double, "
    "avg_amount double, facilities bigint",
    "population": "sheet_id string, uf string, codigo_municipio bigint, nome_municipio string, populacao_estimada bigint",
    "municipality_capacity": "municipality_id int, beds bigint, public_beds bigint, icu_beds bigint, "
    "facilities_with_capacity bigint",
}


# The row order of each exported file: (column, descending) pairs, NULLs last.
EXPORT_ORDER = {
    "monthly_seasonality": [("year_month", False)],
    "capacity_indicator": [("pressure", True), ("municipality_id", False)],
    "extended_indicator": [("pressure", True), ("municipality_id", False)],
    "chapter_summary": [("admissions", True), ("chapter", False)],
    "chapter_by_municipality": [("chapter", False), ("admissions", True), ("municipality_id", False)],
    "chapter_by_month": [("chapter", False), ("year_month", False), ("period_year", False)],
    "municipality_volume": [("municipality_id", False)],
    "municipality_capacity": [("municipality_id", False)],
    "population": [("sheet_id", False), ("codigo_municipio", False)],
}

# Quotes inside a value are doubled and nothing is trimmed, so every text comes back as it was.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _order(name: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() if down else F.col(c).asc_nulls_last() for c, down in EXPORT_ORDER[name]]


def column_names(schema_ddl: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in schema_ddl.split(",")]


def write_csv(table: DataFrame, name: str, folder: str) -> str:
    """Write ``table`` as one headed CSV file under ``folder/name``, replacing an earlier export.

    Returns the path of the file. The serving tables hold one row per
    municipality, chapter, month or facility, so a single writer task is
    enough for them.
    """
    return _write_one_csv(table.select(*column_names(SERVING_SCHEMAS[name])), name, folder)


def _write_one_csv(table: DataFrame, name: str, folder: str) -> str:
    # The rows are moved to one task, rather than coalesced, so that the work before keeps its own tasks.
    ordered = table.repartition(1)
    if name in EXPORT_ORDER:
        ordered = ordered.sortWithinPartitions(*_order(name))
    target = os.path.join(folder, name)
    ordered.write.mode("overwrite").options(**CSV_FORMAT).csv(target)
    files = [f for f in table.sparkSession.read.text(target).inputFiles() if f.endswith(".csv")]
    if len(files) != 1:
        raise RuntimeError(f"export of {name} produced {len(files)} files")
    return files[0]


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The column names on the header line of a CSV file."""
    first = spark.read.text(path).first()
    if first is None:
        return []
    return next(csv.reader(io.StringIO(first[0])))


def check_header(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the file's header names the declared columns of ``name`` in order (case aside)."""
    declared = column_names(SERVING_SCHEMAS[name])
    found = header_of(spark, path)
    if [c.lower() for c in found] != [c.lower() for c in declared]:
        raise ValueError(f"{path}: header {found} does not match the declared columns {declared} of {name}")


def read_serving_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an exported file with the declared schema of ``name`` after checking its header."""
    check_header(spark, path, name)
    df = (
        spark.read.options(**CSV_FORMAT)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(SERVING_SCHEMAS[name])
        .csv(path)
    )
    return df.toDF(*[c.lower() for c in df.columns])


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export every table and report (table_name, rows, header) from the written files."""
    report = []
    for name, table in tables.items():
        path = write_csv(table, name, folder)
        back = read_serving_csv(spark, path, name)
        report.append((name, back.count(), ",".join(header_of(spark, path))))
    return spark.createDataFrame(report, "table_name string, rows bigint, header string")


def with_municipality_name(table: DataFrame, directory: DataFrame | None) -> DataFrame:
    """Any table with `municipality_id` and no `municipality_name` gains the name directly after the code.

    `directory` has municipality_id and name. A code without a name gets NULL, one with two names gives two rows. Other
    tables, and all tables if there is no directory, stay as they are.
    """
    if directory is None or "municipality_id" not in table.columns or "municipality_name" in table.columns:
        return table
    names = directory.select("municipality_id", F.col("name").alias("municipality_name"))
    place = table.columns.index("municipality_id") + 1
    columns = [f"`{c}`" for c in table.columns]
    return table.join(names, "municipality_id", "left").select(*columns[:place], "municipality_name", *columns[place:])


def export_named_tables(
    spark: SparkSession, tables: dict[str, DataFrame], directory: DataFrame | None, folder: str
) -> DataFrame:
    """Write each table as one headed CSV file for reading by people, municipalities named; report the written files.

    The report has a row per table: table_name, rows, named_rows (NULL for tables without names) and header.
    """
    report = []
    for name, table in tables.items():
        named = with_municipality_name(table, directory)
        path = _write_one_csv(named, name, folder)
        back = spark.read.options(**CSV_FORMAT).option("multiLine", True).schema(named.schema).csv(path)
        names = F.count("municipality_name") if "municipality_name" in named.columns else F.lit(None)
        rows, found = back.agg(F.count("*"), names).first()
        report.append((name, rows, found, ",".join(header_of(spark, path))))
    return spark.createDataFrame(report, "table_name string, rows bigint, named_rows bigint, header string")


def publish_views(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Register each exported file as a temporary view under its table name, replacing older ones."""
    report = []
    for name, path in files.items():
        read_serving_csv(spark, path, name).createOrReplaceTempView(name)
        described = [r.col_name for r in spark.sql(f"DESCRIBE TABLE `{name}`").collect() if r.col_name]
        report.append((name, ",".join(c for c in described if not c.startswith("#"))))
    return spark.createDataFrame(report, "table_name string, columns string")
