"""Patient flows between municipalities and the consistency of recorded stays.

Both reports are single grouped passes over the admissions: every measure
is a sum or count, so Spark combines each task's rows map-side before the
shuffle and a hot key (the state capital treats about a tenth of all
patients) only ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.parse import compact_date, decimal_number, whole_number
from carepulse.functions.rounding import mean_half_up, micros, micros_to_double, ratio_half_up


def residence_flow(silver: DataFrame) -> DataFrame:
    """Admissions per (home municipality, treating municipality) pair.

    ``from_elsewhere`` is true when the patient lives outside the treating
    municipality and NULL when either code is unknown; pairs with an unknown
    code are kept as their own rows so the totals add up to every admission.
    """
    home = F.col("residence_municipality_id")
    treating = F.col("municipality_id")
    return (
        silver.groupBy(home, treating)
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            mean_half_up("stay_days", 2).alias("avg_stay_days"),
            micros_to_double(F.sum(micros("amount"))).alias("total_amount"),
        )
        .select(
            "residence_municipality_id",
            "municipality_id",
            (home != treating).alias("from_elsewhere"),
            "admissions",
            "avg_stay_days",
            "total_amount",
        )
    )


def municipality_inflow(flow: DataFrame) -> DataFrame:
    """Per treating municipality: admissions of residents, of patients from elsewhere and the inflow share.

    Re-aggregates the pair table, which is far smaller than the admissions.
    """
    def admissions_where(cond):
        return F.sum(F.when(cond, F.col("admissions")).otherwise(F.lit(0))).cast("long")

    elsewhere = F.col("from_elsewhere")
    out = flow.filter(F.col("municipality_id").isNotNull()).groupBy("municipality_id").agg(
        F.sum("admissions").cast("long").alias("admissions"),
        admissions_where(elsewhere.isNotNull() & ~elsewhere).alias("resident_admissions"),
        admissions_where(elsewhere).alias("inflow_admissions"),
        admissions_where(elsewhere.isNull()).alias("unknown_residence"),
        F.count(F.when(elsewhere, 1)).alias("home_municipalities"),
    )
    return out.select(
        "municipality_id",
        "admissions",
        "resident_admissions",
        "inflow_admissions",
        "unknown_residence",
        "home_municipalities",
        ratio_half_up(F.col("inflow_admissions"), F.col("admissions"), 4).alias("inflow_share"),
    )


def stay_date_consistency(scoped: DataFrame) -> DataFrame:
    """Per landed file: valid admissions whose stay in days differs from discharge minus admission date.

    ``scoped`` holds the scoped landing rows with ``source_file``. Rows count
    as admissions under the silver rule (non-negative stay and amount);
    ``dated`` are those whose two dates both parse, and only they are compared.
    """
    stay = whole_number("DIAS_PERM")
    amount = decimal_number("VAL_TOT")
    span = F.datediff(compact_date("DT_SAIDA"), compact_date("DT_INTER"))
    typed = scoped.select("source_file", stay.alias("stay_days"), amount.alias("amount"), span.alias("span"))
    valid = typed.filter((F.col("stay_days") >= 0) & (F.col("amount") >= 0))
    gap = F.abs(F.col("stay_days") - F.col("span"))
    out = valid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count("span").alias("dated"),
        F.count(F.when(gap > 0, 1)).alias("disagreeing"),
        F.max(gap).alias("max_gap_days"),
    )
    return out.select(
        "source_file",
        "admissions",
        "dated",
        "disagreeing",
        ratio_half_up(F.col("disagreeing"), F.col("dated"), 4).alias("disagreeing_share"),
        "max_gap_days",
    )
