"""The table lineage of one analysis, as lazy DataFrames over a data folder.

``Layers`` names every bronze, silver and gold table of the analysis and
builds each one, on first use, from the landed tables in a folder (one
``<name>.parquet`` per landed table). Nothing is computed or cached here:
each attribute is a logical plan, so Spark prunes the columns, pushes the
scope filters into the Parquet scan and plans every query as a whole. The one
exception is ``keep_cells``: a plan with several branches over the admissions
would scan them once a branch, so its cells are written first and reread.

Silver and gold tables can also be read back from a written layer folder
(see ``carepulse.plans.pipeline``), which is what the refresh jobs do so
that gold never re-parses the raw files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import bronze, gold, reports, silver
from carepulse.operators.bronze import DEFAULT_SCOPE, Scope
from carepulse.sources.tables import read_table, stored, table_path


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a landed table that may be absent; only a missing path is tolerated."""
    try:
        df = spark.read.parquet(table_path(root, name))
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


class Layers:
    """Every table of the analysis over the landed tables in ``root``.

    ``with_population=False`` builds the tables as they are when the
    population table is absent: same schemas, population columns NULL.
    ``keep_cells=True`` stores the admission cells when they are first used,
    so that all tables built from them read the admissions once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scope: Scope = DEFAULT_SCOPE,
        with_population: bool = True,
        keep_cells: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.scope = scope
        self.with_population = with_population
        self.keep_cells = keep_cells

    # landed inputs
    @cached_property
    def raw_admissions(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_admissions")

    @cached_property
    def raw_beds(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_beds")

    @cached_property
    def population(self) -> DataFrame | None:
        if not self.with_population:
            return None
        return read_optional(self.spark, self.root, "population")

    @cached_property
    def directory(self) -> DataFrame:
        return read_table(self.spark, self.root, "municipality_directory")

    # bronze
    @cached_property
    def bronze_admissions(self) -> DataFrame:
        # The landing jobs fail when no admission file family is present; the
        # analyses built on the landing need no extra pass over it to check.
        return bronze.ingest_admissions(self.raw_admissions, self.scope, check_family=False)

    @cached_property
    def bronze_beds(self) -> DataFrame:
        return bronze.ingest_beds(self.raw_beds, self.scope)

    # silver
    @cached_property
    def admissions(self) -> DataFrame:
        return silver.silver_admissions(self.bronze_admissions)

    @cached_property
    def capacity(self) -> DataFrame:
        return silver.facility_capacity(self.bronze_beds)

    @cached_property
    def cells(self) -> DataFrame:
        cells = gold.admission_cells(self.admissions)
        return stored(cells, "admission-cells") if self.keep_cells else cells

    @cached_property
    def bridge(self) -> DataFrame:
        # The distinct (facility, municipality) pairs of the cells are those of the admissions.
        return silver.facility_municipality(self.cells)

    # gold
    @cached_property
    def seasonality(self) -> DataFrame:
        return gold.monthly_seasonality(self.cells)

    @cached_property
    def volume(self) -> DataFrame:
        return gold.municipality_volume(self.cells)

    @cached_property
    def municipality_capacity(self) -> DataFrame:
        return gold.municipality_capacity(self.capacity, self.bridge)

    @cached_property
    def indicator(self) -> DataFrame:
        return gold.capacity_indicator(self.volume, self.municipality_capacity)

    @cached_property
    def chapter_summary(self) -> DataFrame:
        return gold.chapter_summary(self.cells)

    @cached_property
    def by_municipality(self) -> DataFrame:
        return gold.chapter_by_municipality(self.cells, self.population)

    @cached_property
    def by_month(self) -> DataFrame:
        return gold.chapter_by_month(self.cells)

    @cached_property
    def dominant(self) -> DataFrame:
        return gold.dominant_chapter(self.by_municipality)

    @cached_property
    def extended(self) -> DataFrame:
        return gold.extended_indicator(self.indicator, self.dominant, self.population)

    @cached_property
    def model_base(self) -> DataFrame:
        return reports.model_base(self.extended)

    @cached_property
    def facility_pressure(self) -> DataFrame:
        return gold.facility_pressure(self.cells, self.capacity)

    @cached_property
    def directory_codes(self) -> DataFrame:
        return gold.directory_codes(self.directory)
