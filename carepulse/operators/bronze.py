"""Bronze landing: scope the raw feeds to the state and months under study.

Nothing is typed or deduplicated here; each operator is a filter plus a
column selection. The filters are written as equality, IN and prefix
predicates on the stored columns so Spark pushes them into the Parquet
scan (``PushedFilters``) and prunes every column that is not carried.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import ADMISSION_COLUMNS, BED_COLUMNS, align_columns, require_columns

ADMISSION_FAMILY = "RD"


@dataclass(frozen=True)
class Scope:
    """The state and competence months an analysis covers; a year of None stands for every year."""

    state_code: str = "35"
    state_abbr: str = "SP"
    year: str | None = "2024"
    months: tuple[str, ...] = field(default=("02", "06", "08", "12"))

    @property
    def competences(self) -> list[int]:
        """The months as yyyymm integers, the key of the bed snapshots."""
        return [int(self.year) * 100 + int(m) for m in self.months]


DEFAULT_SCOPE = Scope()
EVERY_MONTH = tuple(f"{month:02d}" for month in range(1, 13))
YEAR_SCOPE = Scope(months=EVERY_MONTH)
ALL_TIME = Scope(year=None, months=EVERY_MONTH)


def file_family(source_file: str = "source_file") -> Column:
    """The file family: the first two characters of the file name, upper-cased."""
    return F.upper(F.col(source_file).substr(1, 2))


def _family_prefix(family: str, source_file: str = "source_file") -> Column:
    """True when the file name starts with ``family`` in any letter case.

    Written as prefix tests on the stored column, which the Parquet reader
    can push down, rather than as a function of the column.
    """
    a, b = family[0], family[1]
    prefixes = {x + y for x in (a.upper(), a.lower()) for y in (b.upper(), b.lower())}
    cond = None
    for p in sorted(prefixes):
        c = F.col(source_file).startswith(p)
        cond = c if cond is None else cond | c
    return cond


def admission_file_families(raw: DataFrame) -> DataFrame:
    """Families present among landed admission files, whether each is kept, files and rows.

    Raises ValueError when no admission (RD) family is present.
    """
    out = (
        raw.groupBy(file_family().alias("family"))
        .agg(F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"))
        .select("family", (F.col("family") == ADMISSION_FAMILY).alias("kept"), "files", "rows")
    )
    require_admission_family(raw)
    return out


def require_admission_family(raw: DataFrame) -> None:
    """Fail when no landed file belongs to the admission (RD) family."""
    if raw.filter(_family_prefix(ADMISSION_FAMILY)).limit(1).count() == 0:
        raise ValueError("no admission file family 'RD' among the landed files")


def state_files(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows of the state's RD files, whatever their competence month, every column kept."""
    return raw.filter(_family_prefix(ADMISSION_FAMILY) & F.col("UF_ZI").startswith(scope.state_code))


def scope_admissions(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rows of the state's RD files for the scoped year and months, every column kept."""
    year = F.col("ANO_CMPT").rlike(r"^[0-9]{4}\z") if scope.year is None else F.col("ANO_CMPT") == scope.year
    return state_files(raw, scope).filter(year & F.col("MES_CMPT").isin(list(scope.months)))


def ingest_admissions(raw: DataFrame, scope: Scope = DEFAULT_SCOPE, check_family: bool = True) -> DataFrame:
    """Scoped admission records of the state's RD files, text unchanged, repeats kept.

    Columns are bound by name; a column an extract lacks becomes NULL.
    """
    if check_family:
        require_admission_family(raw)
    return align_columns(scope_admissions(raw, scope), ADMISSION_COLUMNS)


def period_coverage(bronze: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per expected competence month with its landed row count and whether it arrived."""
    spark = bronze.sparkSession
    expected = spark.createDataFrame(
        [(scope.year, m) for m in scope.months], "period_year string, period_month string"
    )
    counts = bronze.groupBy(
        F.col("ANO_CMPT").alias("period_year"), F.col("MES_CMPT").alias("period_month")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return expected.join(counts, ["period_year", "period_month"], "left").select(
        "period_year",
        "period_month",
        F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("arrived"),
    )


def ingest_beds(raw_beds: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The state's bed snapshots for the scoped months, bound by header name."""
    require_columns(raw_beds, list(BED_COLUMNS), "bed file")
    scoped = raw_beds.filter((F.col("UF") == scope.state_abbr) & F.col("COMP").isin(scope.competences))
    return align_columns(scoped, list(BED_COLUMNS), BED_COLUMNS)


def feed_columns(raw: DataFrame) -> DataFrame:
    """Describe a feed of unknown layout: one row per stored column with the feed's row count."""
    spark = raw.sparkSession
    layout = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(raw.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return layout.withColumn("rows", F.lit(raw.count()).cast("long"))


# Numeric codes of the 27 federative units by abbreviation (the first two
# digits of every municipality code of the unit).
STATE_CODES = {
    "RO": "11", "AC": "12", "AM": "13", "RR": "14", "PA": "15", "AP": "16", "TO": "17",
    "MA": "21", "PI": "22", "CE": "23", "RN": "24", "PB": "25", "PE": "26", "AL": "27", "SE": "28", "BA": "29",
    "MG": "31", "ES": "32", "RJ": "33", "SP": "35",
    "PR": "41", "SC": "42", "RS": "43",
    "MS": "50", "MT": "51", "GO": "52", "DF": "53",
}


def scope_for(state_abbr: str, year: str = "2024", months: tuple[str, ...] = DEFAULT_SCOPE.months) -> Scope:
    """The scope of one state by its abbreviation."""
    return Scope(state_code=STATE_CODES[state_abbr.upper()], state_abbr=state_abbr.upper(), year=year, months=months)


def state_of(code: Column | str) -> Column:
    """The state code of a municipality or manager code: its first two characters."""
    c = F.col(code) if isinstance(code, str) else code
    return c.cast("string").substr(1, 2)
