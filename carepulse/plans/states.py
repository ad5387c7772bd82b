"""The whole refresh for any number of states at once, from the published files to each state's flagship table.

Every table is partitioned by state, and the admissions by competence month as well. A run replaces the partitions of
the states and months that it was asked for and leaves all others as they are, so states can be refreshed one by one or
together. Each state gets the rows that it would get alone: the state is part of every grouping and join.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import bronze, silver
from carepulse.operators.bronze import EVERY_MONTH, STATE_CODES, Scope
from carepulse.plans.pipeline import write_gold_tables, write_table
from carepulse.sources import monthly, registry
from carepulse.sources.tables import ADMISSION_COLUMNS, BED_COLUMNS, align_columns, read_bed_csv, read_dimension_csv, require_columns, write_partitioned

POPULATION_SCHEMA = "uf string, codigo_municipio bigint, nome_municipio string, populacao_estimada bigint"


@dataclass(frozen=True)
class PublishedFiles:
    """Where the published files are: a folder of monthly admission files, the bed and population CSV files, and the landed registry pages."""

    admissions: str
    beds: str
    population: str
    registry: str


def replace_partitions(rows: DataFrame, table: str, keys: list[str], asked: Iterable[tuple]) -> DataFrame:
    """Replace the asked partitions of a stored table by `rows`; one without rows becomes empty, all others stay.

    `asked` holds all combinations of some values of the text columns `keys`, and `rows` must lie within them. Returns
    these partitions read back.
    """
    spark, asked = rows.sparkSession, set(asked)
    write_partitioned(spark, rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), keys, table)
    present = {tuple(r) for r in rows.select(*keys).distinct().collect()}
    # The keys of a stored table are few: states, or states and months.
    old = {tuple(r) for r in spark.read.schema(rows.schema).parquet(table).select(*keys).distinct().collect()}
    empty = spark.createDataFrame([], rows.drop(*keys).schema)
    for key in (old & asked) - present:
        empty.write.mode("overwrite").parquet(os.path.join(table, *[f"{k}={v}" for k, v in zip(keys, key)]))
    stored = spark.read.schema(rows.schema).parquet(table).select(*rows.columns)
    # All combinations are asked for, so that a condition on each key prunes the partitions.
    for place, key in enumerate(keys):
        stored = stored.filter(F.col(key).isin(sorted({x[place] for x in asked})))
    return stored


def _state(code: Column) -> Column:
    """The abbreviation of a state's numeric code."""
    return F.create_map(*[F.lit(x) for abbreviation, known in STATE_CODES.items() for x in (known, abbreviation)])[code]


def refresh_states(
    spark: SparkSession,
    files: PublishedFiles,
    out: str,
    states: Iterable[str] = tuple(STATE_CODES),
    year: str = "2024",
    months: tuple[str, ...] = EVERY_MONTH,
) -> DataFrame:
    """Rebuild bronze, silver and gold of the given states and months under `out`; return their flagship table.

    The flagship table has a `state` column before those of the extended indicator. A state without admissions has no
    rows. Gold tables and facility capacities cover the months of the last run for their state.
    """
    states = [x.upper() for x in states]
    scope = Scope(year=year, months=tuple(months))
    by_state = [(x,) for x in states]
    within = ("state",)

    def put(layer: str, name: str, df: DataFrame) -> DataFrame:
        return replace_partitions(df, os.path.join(out, layer, name), ["state"], by_state)

    published, families = monthly.read_monthly_files(spark, files.admissions, ADMISSION_COLUMNS)
    write_table(families, os.path.join(out, "bronze"), "file_families")
    state = _state(bronze.state_of("UF_ZI"))
    scoped = bronze.scope_admissions(published, replace(scope, state_code="")).withColumn("state", state)
    scoped = scoped.filter(F.col("state").isin(states)).select("state", *ADMISSION_COLUMNS)
    by_month = [(x, year, month) for x in states for month in months]
    landed = replace_partitions(scoped, os.path.join(out, "bronze", "admissions"), ["state", "ANO_CMPT", "MES_CMPT"], by_month)
    typed = silver.silver_admissions(landed, within)
    admissions = replace_partitions(
        typed, os.path.join(out, "silver", "admissions"), ["state", "period_year", "period_month"], by_month
    )

    snapshots = read_bed_csv(spark, files.beds)
    require_columns(snapshots, list(BED_COLUMNS), "bed file")
    snapshots = snapshots.filter(F.col("UF").isin(states) & F.col("COMP").isin(scope.competences))
    beds = put("bronze", "beds", align_columns(snapshots, list(BED_COLUMNS), BED_COLUMNS).withColumn("state", F.col("UF")))
    capacity = put("silver", "facility_capacity", silver.facility_capacity(beds, within))
    bridge = put("silver", "facility_municipality", silver.facility_municipality(admissions, within))

    codes = [int(STATE_CODES[x]) for x in states]
    records = registry.ingest_registries(spark.read.parquet(files.registry), codes)
    records = records.withColumn("state", _state(F.col("codigo_uf").cast("string"))).drop("codigo_uf")
    put("silver", "facility_registry", registry.facility_registry(records, within))

    population = read_dimension_csv(spark, files.population, POPULATION_SCHEMA)
    tables = write_gold_tables(admissions, capacity, bridge, population, lambda name, df: put("gold", name, df), within)
    return tables["extended_indicator"]
