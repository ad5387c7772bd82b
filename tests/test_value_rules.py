"""Value rules on hand-written rows with hand-written results. All texts, pages and amounts are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from carepulse.functions.chapters import BLOOD, EAR, EYE, NEOPLASMS, UNCLASSIFIED, chapter_of
from carepulse.functions.parse import whole_number
from carepulse.functions.rounding import mean_decimal_half_up, money_sum
from carepulse.operators import silver
from carepulse.plans import pipeline, queries
from carepulse.sources import registry, serving, sheets


def test_short_diagnosis_codes(spark):
    expected = {"D5": NEOPLASMS, "D50": BLOOD, "h6": EYE, "H60": EAR, "D": UNCLASSIFIED, "D5\n": UNCLASSIFIED, "D49": UNCLASSIFIED}
    rows = spark.createDataFrame([(x,) for x in expected], "code string").select("code", chapter_of("code"))
    assert {tuple(x) for x in rows.collect()} == set(expected.items())


def test_numbers_end_with_their_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("",)], "x string").select(whole_number("x"))
    assert [x[0] for x in rows.collect()] == [12, None, -3, None]


def test_means_and_sums_are_exact(spark):
    rows = spark.createDataFrame([(1.01,), (1.01,), (1.03,), (1.15,)], "x double")
    assert rows.agg(mean_decimal_half_up("x", 1)).first()[0] == 1.1
    huge = spark.createDataFrame([(1e25,), (2.5,)], "x double")
    assert tuple(huge.agg(money_sum("x"), mean_decimal_half_up("x", 1)).first()) == (2.5, 2.5)


def test_quality_counts_texts_not_their_size(spark):
    row = {"source_file": "f", "DIAS_PERM": "99999999999", "VAL_TOT": "1.5", "DT_INTER": "20240230", "DT_SAIDA": "20240229", "MUNIC_MOV": "35", "DIAG_PRINC": "A"}
    rows = spark.createDataFrame([row, row | {"DIAS_PERM": "-1"}, row | {"VAL_TOT": "-0.00"}, row | {"VAL_TOT": "-0.01"}])
    found = silver.quality_report(rows).first()
    assert (found["bad_stay"], found["bad_amount"], found["bad_admitted_on"], found["bad_discharged_on"], found["kept"]) == (1, 1, 4, 0, 2)


def _sheet(sheet_id, header):
    return [(sheet_id, 1, ["Estimativas"]), (sheet_id, 2, header), (sheet_id, 3, ["SP", "35", "50308", "São Paulo", "100"])]


HEADER = ["UF\n", "\tCOD. \n UF", "COD. MUNIC", "NOME DO MUNICÍPIO ", "\nPOPULAÇÃO ESTIMADA"]


def test_headers_with_line_breaks_bind(spark):
    rows = spark.createDataFrame(_sheet("a", HEADER), "sheet_id string, row_no int, cells array<string>")
    assert tuple(sheets.sheet_layout(rows).first()) == ("a", 2, 1, 2, 3, 4, 5)
    assert tuple(sheets.build_population(rows).first()) == ("a", "SP", 355030, "São Paulo", 100)


def test_every_faulty_sheet_is_named(spark):
    rows = [row for k in range(30) for row in _sheet(f"s{k:02}", HEADER[:4])]
    with pytest.raises(ValueError) as raised:
        sheets.sheet_layout(spark.createDataFrame(rows, "sheet_id string, row_no int, cells array<string>"))
    assert all(f"sheet s{k:02}: unbound field(s) population_pos" in str(raised.value) for k in range(30))


@pytest.mark.parametrize(
    ("one", "other", "kept"),
    [
        ({"a": {"b": {"c": 1, "d": [{"e": 1, "f": 2}]}}}, {"a": {"b": {"d": [{"f": 2, "e": 1}], "c": 1}}}, 1),
        ({"a": "5"}, {"a": 5}, 2),
        ({"a": [1, 2]}, {"a": [2, 1]}, 2),
    ],
)
def test_records_are_compared_at_every_depth(spark, one, other, kept):
    bodies = [json.dumps([{"codigo_uf": 35} | one]), json.dumps({"estabelecimentos": [other | {"codigo_uf": 35}]})]
    pages = spark.createDataFrame([("x", k, body) for k, body in enumerate(bodies)], "crawl_id string, page_no int, body string")
    assert registry.kept_pages(pages).count() == kept
    assert registry.kept_pages(pages, max_pages=1).count() == 1


def test_texts_survive_the_csv_files(spark, tmp_path):
    names = [" X ", "line\nbreak", 'quote " and, comma', "back\\slash\\", '\\"', "é", None]
    rows = spark.createDataFrame([("c", k, 10 - k, x) for k, x in enumerate(names)], serving.SERVING_SCHEMAS["chapter_by_municipality"])
    path = serving.write_csv(rows.repartition(4), "chapter_by_municipality", str(tmp_path))
    assert [x["municipality_name"] for x in serving.read_serving_csv(spark, path, "chapter_by_municipality").collect()] == names


def test_jobs_replace_their_tables(spark, tiny):
    for job in (pipeline.build_silver, pipeline.build_gold, pipeline.export_serving_csv):
        assert sorted(job(spark, tiny).collect()) == sorted(job(spark, tiny).collect())
    silver_root = pipeline.job_folder(spark, tiny, "silver")
    assert pipeline.read_layer(spark, silver_root, "silver_admissions").count() == queries.silver_admissions(spark, tiny).count()
    exported = os.listdir(os.path.join(pipeline.job_folder(spark, tiny, "gold"), "serving"))
    assert sorted(exported) == sorted(pipeline.GOLD_TABLES)


def test_failed_feeds(spark, tiny, tmp_path):
    for name in ("raw_admissions", "raw_beds"):
        os.symlink(os.path.join(tiny, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    found = {x["feed"]: x["status"] for x in pipeline.land_bronze(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {"admissions": "ok", "registry": "failed", "beds": "ok"}
    with pytest.raises(Exception, match="raw_admissions"):
        pipeline.land_bronze(spark, str(tmp_path / "none"), str(tmp_path / "out"))


@pytest.mark.parametrize("name", ["extended_indicator", "pressure_model_metrics", "explain_pressure", "transfer_candidates"])
def test_results_are_planned_without_the_raw_admissions(spark, tiny, name):
    files = getattr(queries, name)(spark, tiny).inputFiles()
    assert not [x for x in files if "raw_admissions" in x]


def test_registry_preview_and_quantiles(spark, small):
    names = queries.facility_registry(spark, small)
    assert names.select("facility_id", "trade_name").count() == queries.ingest_registry(spark, small).count()
    assert queries.preview_rows(spark, small).count() == 5
    found = queries.chapter_stay_quantiles(spark, small)
    total = found.agg(F.sum("admissions")).first()[0] if "admissions" in found.columns else None
    assert total in (None, queries.silver_admissions(spark, small).count())
