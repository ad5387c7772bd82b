"""Refresh jobs write tables equal to the queries of the same name, and reruns replace them."""

from __future__ import annotations

import os

import pytest

from carepulse.plans import pipeline, queries
from carepulse.plans.layers import Layers
from carepulse.sources import serving
from tests.compare import normalized


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_full_refresh_tables_equal_queries(spark, small, tmp_path):
    out = str(tmp_path / "refresh")
    report = {r.table_name: r.rows for r in pipeline.refresh(spark, small, out).collect()}
    assert len(report) == 11
    silver_root = os.path.join(out, "silver")
    gold_root = os.path.join(out, "gold")
    for name in pipeline.SILVER_TABLES:
        stored = pipeline.read_layer(spark, silver_root, name)
        _same(stored, getattr(queries, name)(spark, small))
        assert report[name] == stored.count()
    for name in pipeline.GOLD_TABLES:
        stored = pipeline.read_layer(spark, gold_root, name)
        _same(stored, getattr(queries, name)(spark, small))
        assert report[name] == stored.count()
    # a rerun into the same folder replaces rather than appends
    again = {r.table_name: r.rows for r in pipeline.refresh(spark, small, out).collect()}
    assert again == report


def test_silver_admissions_partitioned_by_competence(spark, small, tmp_path):
    out = str(tmp_path / "silver")
    layers = Layers(spark, small)
    pipeline.build_silver_tables(layers.bronze_admissions, layers.bronze_beds, out)
    entries = os.listdir(os.path.join(out, "silver_admissions"))
    assert any(e.startswith("period_year=") for e in entries)
    months = os.listdir(os.path.join(out, "silver_admissions", "period_year=2024"))
    assert "period_month=02" in months


def test_bronze_status(spark, small):
    rows = {r.feed: (r.status, r.rows) for r in pipeline.refresh_bronze(spark, small).collect()}
    assert set(rows) == {"admissions", "registry", "beds"}
    assert all(status == "ok" for status, _ in rows.values())
    assert rows["admissions"][1] == queries.ingest_admissions(spark, small).count()
    assert rows["registry"][1] == queries.ingest_registry(spark, small).count()
    assert rows["beds"][1] == queries.ingest_beds(spark, small).count()


def test_serving_csv_round_trip(spark, small, tmp_path):
    indicator = queries.capacity_indicator(spark, small)
    path = serving.write_csv(indicator, "capacity_indicator", str(tmp_path))
    back = serving.read_serving_csv(spark, path, "capacity_indicator")
    assert back.columns == indicator.columns
    _same(back, indicator)


def test_swapped_header_fails(spark, small, tmp_path):
    indicator = queries.capacity_indicator(spark, small)
    cols = indicator.columns
    swapped = indicator.select(cols[1], cols[0], *cols[2:])
    target = str(tmp_path / "swapped")
    swapped.coalesce(1).write.option("header", True).csv(target)
    with pytest.raises(ValueError):
        serving.read_serving_csv(spark, target, "capacity_indicator")


def test_export_reports_header_and_rows(spark, small):
    report = {r.table_name: (r.rows, r.header) for r in pipeline.export_serving_csv(spark, small).collect()}
    assert report["capacity_indicator"][0] == queries.capacity_indicator(spark, small).count()
    assert report["chapter_summary"][1] == "chapter,admissions,avg_stay_days,avg_amount"


def test_ad_hoc_sql_binds_parameters(spark, small):
    pipeline.register_gold_views(spark, small)
    rows = pipeline.run_sql(
        spark, "SELECT count(*) AS n FROM capacity_indicator WHERE admissions >= :floor", {"floor": 30}
    ).first()
    expected = queries.capacity_indicator(spark, small).filter("admissions >= 30").count()
    assert rows.n == expected


def test_month_replacement(spark, tmp_path):
    cols = ["UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "MUNIC_MOV", "DT_INTER", "DT_SAIDA", "DIAS_PERM", "VAL_TOT",
            "IDADE", "SEXO", "DIAG_PRINC", "CNES", "source_file"]

    # made-up admission records of two months; a later delivery of February holds only invalid stays
    def row(month, stay, n):
        return ("355030", "2024", month, "355030", "355030", "20240201", "20240203", stay, "10.00", "40", "1", "J18",
                str(n), f"RDSP24{month}.parquet")

    first = spark.createDataFrame([row("02", "2", 1), row("02", "3", 2), row("06", "1", 3)], ", ".join(f"{c} string" for c in cols))
    table = str(tmp_path / "silver_admissions")
    pipeline.replace_months(first, table)
    again = pipeline.replace_months(first, table)
    assert again.count() == 3
    june = spark.createDataFrame([row("06", "5", 4), row("06", "6", 5)], first.schema)
    after = pipeline.replace_months(june, table)
    assert sorted((r.period_month, r.stay_days) for r in after.collect()) == [("02", 2), ("02", 3), ("06", 5), ("06", 6)]
    bad_feb = spark.createDataFrame([row("02", "x", 6)], first.schema)
    final = pipeline.replace_months(bad_feb, table)
    assert sorted((r.period_month, r.stay_days) for r in final.collect()) == [("06", 5), ("06", 6)]
