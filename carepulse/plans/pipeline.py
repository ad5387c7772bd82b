"""Refresh jobs: land bronze, rebuild silver and gold by overwrite, publish serving files.

Each job writes its tables under an output folder with ``mode("overwrite")``,
so a rerun, or a run restarted after a stop, replaces what an earlier run
left instead of appending to it. Gold is always built from the silver tables
read back from storage, never from the lineage that produced them, so the
raw files are parsed once per refresh and a lost executor only recomputes
from the last written table.

Row counts are taken from the written tables (a Parquet count reads only the
file footers), so a report always describes what is stored.
"""

from __future__ import annotations

import logging
import os
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import areas, bronze, gold, history, models, reports, silver
from carepulse.operators.bronze import ALL_TIME, DEFAULT_SCOPE, Scope
from carepulse.plans.layers import Layers, read_optional
from carepulse.sources import monthly, registry, serving, sheets
from carepulse.sources.tables import ADMISSION_COLUMNS, read_table, stored, workspace, write_partitioned

LOG = logging.getLogger(__name__)

SILVER_TABLES = ["silver_admissions", "facility_capacity", "facility_municipality"]
GOLD_TABLES = [
    "monthly_seasonality",
    "municipality_volume",
    "municipality_capacity",
    "capacity_indicator",
    "chapter_summary",
    "chapter_by_municipality",
    "chapter_by_month",
    "extended_indicator",
]
PARTITIONS = {"silver_admissions": ["period_year", "period_month"]}
SILVER_SCHEMA = (
    "facility_id int, residence_municipality_id int, municipality_id int, admitted_on date, discharged_on date, "
    "stay_days int, amount double, age int, sex string, diagnosis string, chapter string, period_year string, "
    "period_month string"
)


def job_folder(spark: SparkSession, root: str, job: str, scope: Scope = DEFAULT_SCOPE) -> str:
    """The output folder of ``job`` over the landing ``root`` for one scope.

    It is the same for every run, so a rerun replaces its tables, and no other scope's run does.
    """
    landing = f"{os.path.basename(root.rstrip('/'))}-{zlib.crc32(root.rstrip('/').encode()):08x}"
    covered = "-".join([scope.state_abbr, scope.year or "all", *scope.months])
    return os.path.join(workspace(spark), "jobs", landing, covered, job)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the workspace."""
    return os.path.join(workspace(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite table ``name`` under ``root`` and return it read back from storage."""
    path = os.path.join(root, name)
    writer = df.write.mode("overwrite")
    if name in PARTITIONS:
        write_partitioned(df.sparkSession, writer, PARTITIONS[name], path)
    else:
        writer.parquet(path)
    # Reading with the written schema keeps partition values as the text they were.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A written layer table, with the columns in their declared order."""
    path = os.path.join(root, name)
    if name == "silver_admissions" or name.startswith("silver_admissions"):
        return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*silver.SILVER_ADMISSION_COLUMNS)
    return spark.read.parquet(path)


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# ---------------------------------------------------------------- bronze


def land_bronze(spark: SparkSession, landing: str, out: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Land admissions, registry and beds in turn; report each feed's status and rows.

    A failure of the admission feed ends the run; a registry or bed failure
    is recorded and the run goes on.
    """
    status = []
    raw = read_table(spark, landing, "raw_admissions")
    # the family report fails the run when no admission family landed
    write_table(bronze.admission_file_families(raw), out, "admission_file_families")
    landed = write_table(bronze.ingest_admissions(raw, scope, check_family=False), out, "bronze_admissions")
    write_table(bronze.period_coverage(landed, scope), out, "period_coverage")
    status.append(("admissions", "ok", landed.count()))

    try:
        records = registry.ingest_registry(read_table(spark, landing, "registry_pages"), int(scope.state_code))
        written = write_table(records, out, "bronze_registry")
        write_table(registry.facility_registry(written), out, "facility_registry")
        written.write.mode("overwrite").option("encoding", "UTF-8").json(os.path.join(out, "registry_archive"))
        status.append(("registry", "ok", written.count()))
    except Exception:
        LOG.exception("the registry feed failed; the run goes on without it")
        status.append(("registry", "failed", None))

    try:
        beds = bronze.ingest_beds(read_table(spark, landing, "raw_beds"), scope)
        status.append(("beds", "ok", write_table(beds, out, "bronze_beds").count()))
    except Exception:
        LOG.exception("the bed feed failed; the run goes on without it")
        status.append(("beds", "failed", None))
    return spark.createDataFrame(status, "feed string, status string, rows bigint")


def land_feed(spark: SparkSession, feed: DataFrame, out: str, name: str = "unknown_feed") -> DataFrame:
    """Land a feed of unknown layout with every stored column; describe the written table."""
    return bronze.feed_columns(write_table(feed, out, name))


def land_unknown_feed(spark: SparkSession, root: str) -> DataFrame:
    """The admission landing treated as an exploratory feed: written whole, then described."""
    return land_feed(spark, read_table(spark, root, "raw_admissions"), job_folder(spark, root, "feed"))


# ---------------------------------------------------------------- silver and gold


def build_silver_tables(bronze_admissions: DataFrame, bronze_beds: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the three silver tables and return them read back from storage."""
    admissions = write_table(silver.silver_admissions(bronze_admissions), out, "silver_admissions")
    capacity = write_table(silver.facility_capacity(bronze_beds), out, "facility_capacity")
    bridge = write_table(silver.facility_municipality(admissions), out, "facility_municipality")
    return {"silver_admissions": admissions, "facility_capacity": capacity, "facility_municipality": bridge}


def build_gold_tables(
    spark: SparkSession, silver_root: str, population: DataFrame | None, out: str
) -> dict[str, DataFrame]:
    """Write the eight gold tables from the stored silver tables; return them read back."""
    silver_tables = [read_layer(spark, silver_root, name) for name in SILVER_TABLES]
    return write_gold_tables(*silver_tables, population, lambda name, df: write_table(df, out, name))


def write_gold_tables(
    admissions: DataFrame,
    capacity: DataFrame,
    bridge: DataFrame,
    population: DataFrame | None,
    write: Callable[[str, DataFrame], DataFrame],
    within: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Build the eight gold tables, each handed to ``write``, which returns it read back from storage.

    The admissions are read once, into the stored admission cells; every
    other table is written in lineage order from stored earlier tables, so
    nothing upstream is recomputed and a lost executor only redoes the
    table being written.
    """
    cells = write("admission_cells", gold.admission_cells(admissions, within))
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> None:
        written[name] = write(name, df)

    put("monthly_seasonality", gold.monthly_seasonality(cells, within))
    put("municipality_volume", gold.municipality_volume(cells, within))
    put("municipality_capacity", gold.municipality_capacity(capacity, bridge, within))
    put(
        "capacity_indicator",
        gold.capacity_indicator(written["municipality_volume"], written["municipality_capacity"], within),
    )
    put("chapter_summary", gold.chapter_summary(cells, within))
    put("chapter_by_municipality", gold.chapter_by_municipality(cells, population, within))
    put("chapter_by_month", gold.chapter_by_month(cells, within))
    dominant = gold.dominant_chapter(written["chapter_by_municipality"], within)
    put("extended_indicator", gold.extended_indicator(written["capacity_indicator"], dominant, population, within))
    return written


def export_gold(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Publish the gold tables as headed CSV files; report them."""
    return serving.export_tables(spark, {n: tables[n] for n in GOLD_TABLES}, folder)


def refresh(spark: SparkSession, landing: str, out: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Full refresh: silver from the landing, gold from stored silver, CSV exports; report the tables."""
    raw = read_table(spark, landing, "raw_admissions")
    bronze_admissions = bronze.ingest_admissions(raw, scope)
    bronze_beds = bronze.ingest_beds(read_table(spark, landing, "raw_beds"), scope)
    silver_root = os.path.join(out, "silver")
    silver_tables = build_silver_tables(bronze_admissions, bronze_beds, silver_root)
    population = read_optional(spark, landing, "population")
    gold_stored = build_gold_tables(spark, silver_root, population, os.path.join(out, "gold"))
    export_gold(spark, gold_stored, os.path.join(out, "serving"))
    counts = [(n, t.count()) for n, t in {**silver_tables, **gold_stored}.items()]
    return _report(spark, counts)


# ---------------------------------------------------------------- jobs over a landing folder


def refresh_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing run over the landed tables in ``root``."""
    return land_bronze(spark, root, job_folder(spark, root, "bronze"))


def build_silver(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Silver job: overwrite the three silver tables of the landing and report their row counts."""
    layers = Layers(spark, root, scope)
    admissions = bronze.ingest_admissions(layers.raw_admissions, scope)
    tables = build_silver_tables(admissions, layers.bronze_beds, job_folder(spark, root, "silver", scope))
    return _report(spark, [(n, t.count()) for n, t in tables.items()])


def _is_written(spark: SparkSession, root: str, names: list[str]) -> bool:
    """Whether each table was written to its end: an interrupted write leaves no success marker."""
    markers = [spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_SUCCESS")) for name in names]
    return all(m.getFileSystem(spark._jsc.hadoopConfiguration()).exists(m) for m in markers)


def build_gold(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Gold job: the eight gold tables and their exports from the silver tables that ``build_silver`` wrote.

    A landing whose silver tables for the scope were never written, or not to their end, gets them first.
    """
    silver_root = job_folder(spark, root, "silver", scope)
    if not _is_written(spark, silver_root, SILVER_TABLES):
        build_silver(spark, root, scope)
    out = job_folder(spark, root, "gold", scope)
    written = build_gold_tables(spark, silver_root, read_optional(spark, root, "population"), out)
    export_gold(spark, written, os.path.join(out, "serving"))
    return _report(spark, [(n, written[n].count()) for n in GOLD_TABLES])


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all eleven silver and gold tables by overwrite and report them."""
    return refresh(spark, root, job_folder(spark, root, "refresh"))


def build_population(spark: SparkSession, root: str) -> DataFrame:
    """Clean the population sheets, write them as one headed CSV file and read it back."""
    cleaned = sheets.build_population(read_table(spark, root, "population_sheets"))
    path = serving.write_csv(cleaned, "population", job_folder(spark, root, "population"))
    return serving.read_serving_csv(spark, path, "population")


def serving_tables(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> dict[str, DataFrame]:
    """Every table published as a serving file; the admissions are read once for all of them."""
    layers = Layers(spark, root, scope, keep_cells=True)
    extended = stored(layers.extended, "extended")
    return {
        "monthly_seasonality": layers.seasonality,
        "capacity_indicator": layers.indicator,
        "extended_indicator": extended,
        "chapter_summary": layers.chapter_summary,
        "chapter_by_municipality": layers.by_municipality,
        "chapter_by_month": layers.by_month,
        "model_base": reports.model_base(extended),
        "cluster_facilities": models.cluster_facilities(layers.facility_pressure),
    }


def export_serving_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one headed CSV file per serving table; report rows and header of each."""
    return serving.export_tables(spark, serving_tables(spark, root), job_folder(spark, root, "serving"))


def export_named_tables(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Export the gold tables and the municipality directory for review, with names beside the municipality codes."""
    layers = Layers(spark, root, scope, keep_cells=True)
    landed = read_optional(spark, root, "municipality_directory")
    directory = None if landed is None else gold.directory_codes(landed)
    tables = gold_layers(layers) | ({} if directory is None else {"directory_codes": directory})
    return serving.export_named_tables(spark, tables, directory, job_folder(spark, root, "named", scope))


def build_service_areas(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the service area of every municipality and the report on the areas; return the report."""
    layers = Layers(spark, root, scope)
    out = job_folder(spark, root, "areas", scope)
    flow = write_table(areas.treatment_flow(layers.admissions), out, "treatment_flow")
    placed = write_table(areas.municipality_areas(flow), out, "municipality_areas")
    return write_table(areas.service_areas(flow, placed, layers.capacity, layers.bridge), out, "service_areas")


def _complete_loads(spark: SparkSession, out: str) -> list[int]:
    """Numbers of the history tables under ``out`` that were written to their end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(out, "registry_history-*", "_SUCCESS"))
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(int(f.getPath().getParent().getName().rpartition("-")[2]) for f in found or [])


def load_registry_history(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Work landed registry pages into the history under ``out``, which the first load creates.

    A newer crawl extends the history; loading a crawl again changes nothing. Every load writes a table of its own,
    numbered upwards, and the last complete one counts: an interrupted load leaves the history as it was.
    """
    records, loads = history.dated_records(pages), _complete_loads(spark, out)
    if loads:
        versions = history.extended_versions(read_layer(spark, out, f"registry_history-{loads[-1]}"), records)
    else:
        versions = history.registry_versions(records)
    return write_table(versions, out, f"registry_history-{loads[-1] + 1 if loads else 1}")


def build_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of the registry from all landed pages and return it."""
    pages = read_table(spark, root, "registry_pages")
    return load_registry_history(spark, pages, run_folder(spark, "registry-history")).select(*history.HISTORY_COLUMNS)


def land_monthly_files(spark: SparkSession, folder: str, out: str, scope: Scope = ALL_TIME) -> DataFrame:
    """Land monthly admission files, however each stores its columns, as one typed table written by overwrite.

    The report of the file families found is written beside it.
    """
    rows, families = monthly.read_monthly_files(spark, folder, ADMISSION_COLUMNS)
    write_table(families, out, "file_families")
    landed = bronze.ingest_admissions(rows, scope, check_family=False)
    return write_table(silver.silver_admissions(landed), out, "silver_admissions")


def read_serving_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the capacity indicator and read it back by its declared schema."""
    indicator = Layers(spark, root, keep_cells=True).indicator
    path = serving.write_csv(indicator, "capacity_indicator", job_folder(spark, root, "indicator"))
    return serving.read_serving_csv(spark, path, "capacity_indicator")


def publish_serving_views(spark: SparkSession, root: str) -> DataFrame:
    """Export the serving tables and register each file as a named table."""
    folder = job_folder(spark, root, "views")
    files = {name: serving.write_csv(df, name, folder) for name, df in serving_tables(spark, root).items()}
    return serving.publish_views(spark, files)


# The sample question of the ad-hoc page: municipalities ranked by the public
# share of their beds, with a bound floor on their admissions.
PUBLIC_SHARE_QUESTION = """
SELECT municipality_id, public_bed_share, public_beds, beds, pressure
FROM capacity_indicator
WHERE public_bed_share IS NOT NULL AND admissions >= :min_admissions
ORDER BY public_bed_share DESC, municipality_id
"""


def gold_layers(layers: Layers) -> dict[str, DataFrame]:
    """The eight gold tables by name."""
    return {
        "monthly_seasonality": layers.seasonality,
        "municipality_volume": layers.volume,
        "municipality_capacity": layers.municipality_capacity,
        "capacity_indicator": layers.indicator,
        "chapter_summary": layers.chapter_summary,
        "chapter_by_municipality": layers.by_municipality,
        "chapter_by_month": layers.by_month,
        "extended_indicator": layers.extended,
    }


def register_gold_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the gold tables of the landing as temporary views under their names."""
    views = gold_layers(Layers(spark, root, keep_cells=True))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run an analyst's SQL over the registered views with bound parameters."""
    return spark.sql(text, args=args or {})


def ad_hoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """Ad-hoc SQL over the gold views: the public-share question with a bound floor."""
    register_gold_views(spark, root)
    return run_sql(spark, PUBLIC_SHARE_QUESTION, {"min_admissions": 1})


# ---------------------------------------------------------------- month replacement


def replace_months(run: DataFrame, table: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Apply the landing and silver rules to one delivery and replace only its months in ``table``.

    The silver table is partitioned by competence year and month and written
    with dynamic partition overwrite: the months present in the delivery are
    replaced whole, every other month is left untouched, and a delivery
    stopped midway commits nothing, so no partial month is ever visible.
    A delivered month whose rows all fail validation is replaced by an empty
    month. Delivering the same months again leaves the table unchanged.
    """
    spark = run.sparkSession
    landed = stored(bronze.ingest_admissions(run, scope, check_family=False), "delivered-admissions")
    rows = silver.silver_admissions(landed)
    keys = PARTITIONS["silver_admissions"]
    write_partitioned(spark, rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), keys, table)
    # The months of one delivery are a handful of (year, month) pairs.
    delivered = landed.select(F.col("ANO_CMPT").alias(keys[0]), F.col("MES_CMPT").alias(keys[1])).distinct()
    emptied = delivered.join(rows.select(*keys).distinct(), keys, "left_anti").collect()
    empty = spark.createDataFrame([], rows.drop(*keys).schema)
    for year, month in emptied:
        empty.write.mode("overwrite").parquet(os.path.join(table, f"{keys[0]}={year}", f"{keys[1]}={month}"))
    return read_layer(spark, os.path.dirname(table), os.path.basename(table))
