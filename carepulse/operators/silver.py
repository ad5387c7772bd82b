"""Silver: typed, validated admissions, facility capacity and the facility bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.chapters import UNCLASSIFIED, chapter_of
from carepulse.functions.parse import (
    BELOW_ZERO,
    DECIMAL_NUMBER,
    DIGITS,
    WHOLE_NUMBER,
    compact_date,
    decimal_number,
    digits_number,
    sex_label,
    whole_number,
)
from carepulse.functions.rounding import mean_half_up

SILVER_ADMISSION_COLUMNS = [
    "facility_id",
    "residence_municipality_id",
    "municipality_id",
    "admitted_on",
    "discharged_on",
    "stay_days",
    "amount",
    "age",
    "sex",
    "diagnosis",
    "chapter",
    "period_year",
    "period_month",
]


def typed_admissions(bronze: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Type and decode every bronze admission row, valid or not; `carried` columns come along as they are."""
    return bronze.select(
        *carried,
        whole_number("CNES").alias("facility_id"),
        whole_number("MUNIC_RES").alias("residence_municipality_id"),
        whole_number("MUNIC_MOV").alias("municipality_id"),
        compact_date("DT_INTER").alias("admitted_on"),
        compact_date("DT_SAIDA").alias("discharged_on"),
        whole_number("DIAS_PERM").alias("stay_days"),
        decimal_number("VAL_TOT").alias("amount"),
        whole_number("IDADE").alias("age"),
        sex_label("SEXO").alias("sex"),
        F.col("DIAG_PRINC").alias("diagnosis"),
        chapter_of("DIAG_PRINC").alias("chapter"),
        F.col("ANO_CMPT").alias("period_year"),
        F.col("MES_CMPT").alias("period_month"),
    )


def silver_admissions(bronze: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid admission: non-negative stay and amount; nothing deduplicated."""
    typed = typed_admissions(bronze, carried)
    return typed.filter((F.col("stay_days") >= 0) & (F.col("amount") >= 0))


def diagnosis_chapters(raw: DataFrame) -> DataFrame:
    """Every distinct principal diagnosis text (NULL included) with its chapter and row count."""
    return (
        raw.groupBy(F.col("DIAG_PRINC").alias("diagnosis"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("diagnosis", chapter_of("diagnosis").alias("chapter"), "rows")
    )


def facility_capacity(bronze_beds: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Each facility's bed counts averaged over its snapshots, rounded half up; apart for each value of `within`."""
    keyed = bronze_beds.withColumn("facility_id", digits_number("CNES"))

    def mean_round(c: str, name: str):
        return mean_half_up(c, 0).cast("long").alias(name)

    return keyed.groupBy(*within, "facility_id").agg(
        F.min("NOME_ESTABELECIMENTO").alias("facility_name"),
        F.min("MUNICIPIO").alias("municipality_name"),
        mean_round("LEITOS_EXISTENTES", "beds"),
        mean_round("LEITOS_SUS", "public_beds"),
        mean_round("UTI_TOTAL_EXIST", "icu_beds"),
        mean_round("UTI_TOTAL_SUS", "public_icu_beds"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def facility_municipality(silver: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (facility_id, municipality_id) pairs seen in the admissions, both non-NULL; apart for each value of `within`."""
    return (
        silver.filter(F.col("facility_id").isNotNull() & F.col("municipality_id").isNotNull())
        .select(*within, "facility_id", "municipality_id")
        .distinct()
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, rows failing each parsing or validity rule, and rows that survive cleaning.

    One grouped pass over the landing; every check is a counted predicate,
    so each file's counts are combined map-side before the shuffle.
    """

    def malformed(name, pattern):
        return ~F.coalesce(F.col(name).rlike(pattern), F.lit(False))

    bad_stay = malformed("DIAS_PERM", WHOLE_NUMBER) | F.col("DIAS_PERM").rlike(BELOW_ZERO)
    bad_amount = malformed("VAL_TOT", DECIMAL_NUMBER) | F.col("VAL_TOT").rlike(BELOW_ZERO)

    def failing(cond, name):
        return F.count(F.when(cond, 1)).alias(name)

    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        failing(bad_stay, "bad_stay"),
        failing(bad_amount, "bad_amount"),
        failing(compact_date("DT_INTER").isNull(), "bad_admitted_on"),
        failing(compact_date("DT_SAIDA").isNull(), "bad_discharged_on"),
        failing(malformed("MUNIC_MOV", DIGITS), "bad_municipality"),
        failing(chapter_of("DIAG_PRINC") == F.lit(UNCLASSIFIED), "unclassified"),
        failing(~bad_stay & ~bad_amount, "kept"),
    )
