"""Refresh of several states from published files, and monthly files that store their columns differently."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from carepulse.operators.bronze import scope_for
from carepulse.plans import pipeline, queries, states
from carepulse.sources import registry, serving

ADMISSIONS = "UF_ZI string, ANO_CMPT string, MES_CMPT string, MUNIC_RES string, MUNIC_MOV string, DT_INTER string, DT_SAIDA string, DIAS_PERM string, VAL_TOT string, IDADE string, SEXO string, DIAG_PRINC string, CNES string"


def _admission(state, month, facility, stay="2"):
    return (f"{state}0000", "2024", month, f"{state}0001", f"{state}0001", "20240201", "20240203", stay, "10.00", "40", "1", "J18", facility)


def _write_file(df, folder, name):
    """One Parquet file of the given name."""
    parts = os.path.join(folder, f"parts-{name}")
    df.coalesce(1).write.parquet(parts)
    os.makedirs(os.path.join(folder, "files"), exist_ok=True)
    part = next(x for x in os.listdir(parts) if x.endswith(".parquet"))
    shutil.copy(os.path.join(parts, part), os.path.join(folder, "files", name))


def _published(spark, folder, rows):
    """Made-up files of two states; facility 0000007 has beds in both."""
    for month in sorted({r[2] for r in rows}):
        _write_file(spark.createDataFrame([r for r in rows if r[2] == month], ADMISSIONS), folder, f"RDBR24{month}.parquet")
    _write_file(spark.createDataFrame([("x",)], "other string"), folder, "SPBR2401.parquet")
    beds = os.path.join(folder, "beds.csv")
    with open(beds, "w", encoding="latin-1") as file:
        file.write("COMP,UF,MUNICIPIO,CNES,NOME_ESTABELECIMENTO,LEITOS_EXISTENTES,LEITOS_SUS,UTI_TOTAL_EXIST,UTI_TOTAL_SUS\n")
        file.write("202401,SP,SÃO,0000007,Saúde,10,5,0,0\n202401,RJ,RIO,0000007,Rio,4,4,0,0\n202402,RJ,RIO,0000007,Rio,6,4,0,0\n")
    people = os.path.join(folder, "population.csv")
    with open(people, "w", encoding="utf-8") as file:
        file.write("uf,codigo_municipio,nome_municipio,populacao_estimada\nSP,350001,São,1000\n")
    pages = os.path.join(folder, "registry")
    body = '[{"codigo_cnes": 7, "codigo_uf": 33}, {"codigo_cnes": 8, "codigo_uf": 35}, {"codigo_cnes": 9, "codigo_uf": 11}]'
    spark.createDataFrame([("c", 0, body), ("c", 1, "[]")], "crawl_id string, page_no int, body string").write.parquet(pages)
    return states.PublishedFiles(os.path.join(folder, "files"), beds, people, pages)


def _flagship(df):
    return sorted(tuple(r) for r in df.select("state", "municipality_id", "admissions", "beds", "municipality_name", "admissions_per_1000").collect())


def test_a_rerun_replaces_its_states_and_months_only(spark, tmp_path):
    first = [_admission("35", "01", "0000007"), _admission("33", "01", "7"), _admission("33", "02", "7"), _admission("11", "01", "7")]
    files = _published(spark, str(tmp_path / "first"), first)
    out = str(tmp_path / "lake")
    found = states.refresh_states(spark, files, out, ["SP", "rj"])
    assert _flagship(found) == [("RJ", 330001, 2, 5, None, None), ("SP", 350001, 1, 10, "São", 1.0)]
    assert spark.read.parquet(f"{out}/bronze/admissions").filter("state = 'SP'").first().CNES == "0000007"
    places = spark.read.parquet(f"{out}/silver/facility_registry").select("state", "facility_id").collect()
    assert sorted(map(tuple, places)) == [("RJ", 7), ("SP", 8)]

    later = _published(spark, str(tmp_path / "later"), [_admission("33", "02", "7", "x"), _admission("33", "03", "7"), _admission("35", "01", "7"), _admission("35", "01", "7")])
    found = states.refresh_states(spark, later, out, ["RJ"], months=("02", "03"))
    assert _flagship(found) == [("RJ", 330001, 1, 6, None, None)]
    silver = spark.read.parquet(f"{out}/silver/admissions").groupBy("state", "period_month").count().collect()
    assert sorted((r[0], int(r[1]), r[2]) for r in silver) == [("RJ", 1, 1), ("RJ", 3, 1), ("SP", 1, 1)]
    assert _flagship(spark.read.parquet(f"{out}/gold/extended_indicator").filter("state = 'SP'")) == [("SP", 350001, 1, 10, "São", 1.0)]


def test_registries_of_many_states_equal_single_ones(spark, small):
    pages = spark.read.parquet(f"{small}/registry_pages.parquet")
    both = registry.ingest_registries(pages, [35, 33, 99], enough=20)
    for code in (35, 33):
        keep = registry.kept_pages(pages, code, enough=20)
        alone = registry.flatten_pages(pages.join(keep, ["crawl_id", "page_no"], "left_semi")).filter(F.col("codigo_uf") == code)
        own = both.filter(F.col("codigo_uf") == code).select("crawl_id", "codigo_cnes", "nome_fantasia")
        assert sorted(map(str, own.collect())) == sorted(map(str, alone.select("crawl_id", "codigo_cnes", "nome_fantasia").collect()))


def test_names_stand_beside_codes(spark, tmp_path):
    directory = spark.createDataFrame([(1, 'Ara"ras'), (2, "Bauru"), (2, "Bauru, SP")], "municipality_id int, name string")
    coded = spark.createDataFrame([("a", 1, 5), ("b", 2, 6), ("c", 3, 7)], "x string, municipality_id int, y int")
    named = coded.withColumn("municipality_name", F.lit("own"))
    tables = {"coded": coded, "named": named, "plain": coded.drop("municipality_id")}
    found = serving.export_named_tables(spark, tables, directory, str(tmp_path / "a")).collect()
    assert [tuple(r) for r in found] == [("coded", 4, 3, "x,municipality_id,municipality_name,y"), ("named", 3, 3, "x,municipality_id,y,municipality_name"), ("plain", 3, None, "x,y")]
    found = serving.export_named_tables(spark, tables, None, str(tmp_path / "b")).first()
    assert tuple(found) == ("coded", 3, None, "x,municipality_id,y")


def test_gold_belongs_to_its_scope_and_needs_whole_silver_tables(spark, tiny):
    expected = {r.table_name: r.rows for r in pipeline.build_gold(spark, tiny).collect()}
    other = scope_for("RJ")
    pipeline.build_silver(spark, tiny, other)
    assert {r.table_name: r.rows for r in pipeline.build_gold(spark, tiny).collect()} == expected
    assert {r.table_name: r.rows for r in pipeline.build_gold(spark, tiny, other).collect()}["municipality_volume"] == queries.municipality_volume(spark, tiny, other).count()
    # An interrupted write leaves a folder without rows and without its success marker.
    table = os.path.join(pipeline.job_folder(spark, tiny, "silver"), "silver_admissions")
    spark.createDataFrame([], pipeline.SILVER_SCHEMA).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table)
    assert {r.table_name: r.rows for r in pipeline.build_gold(spark, tiny).collect()} == expected
