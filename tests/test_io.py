"""Round trips of the readers: extracts aligned by name, file families, encoded CSV, optional dimensions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse.operators.bronze import scope_for, state_of
from carepulse.sources.tables import (
    read_bed_csv,
    read_dimension_csv,
    scan_file_family,
    scan_parquet_files,
    union_by_name,
    write_partitioned,
)


def test_extracts_align_by_name(spark, tmp_path):
    a = spark.createDataFrame([("1", "x")], "A string, B string")
    b = spark.createDataFrame([("y", "2", "z")], "B string, A string, C string")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    merged = scan_parquet_files(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    rows = sorted((r.A, r.B, r.C) for r in merged.collect())
    assert rows == [("1", "x", None), ("2", "y", "z")]
    drifted = spark.createDataFrame([(3, "w")], "A int, B string")
    out = union_by_name([a, drifted], {"A": "string"})
    assert sorted(r.A for r in out.collect()) == ["1", "3"]


def test_partitions_are_written_whole_beyond_the_open_ones(spark, tmp_path):
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    rows = spark.range(0, 400, 1, 1).selectExpr("id", "cast(id % 40 as string) as part")
    write_partitioned(spark, rows.write, ["part"], str(tmp_path / "rows"))
    assert spark.conf.get(limit) == before
    found = spark.read.schema("id long, part string").parquet(str(tmp_path / "rows")).collect()
    assert sorted((r.id, r.part) for r in found) == [(k, str(k % 40)) for k in range(400)]


def test_file_family_filter(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    for name in ("RDSP2402", "rdsp2406", "SPSP2402"):
        spark.createDataFrame([(name,)], "x string").coalesce(1).write.parquet(str(tmp_path / name))
        part = [f for f in os.listdir(tmp_path / name) if f.endswith(".parquet")][0]
        os.replace(tmp_path / name / part, os.path.join(folder, f"{name}.parquet"))
    rows, report = scan_file_family(spark, folder)
    assert sorted(r.source_file for r in rows.collect()) == ["RDSP2402.parquet", "rdsp2406.parquet"]
    assert {(r.family, r.files, r.kept) for r in report.collect()} == {("RD", 2, True), ("SP", 1, False)}
    with pytest.raises(ValueError):
        scan_file_family(spark, folder, prefix="ER")


def test_latin1_bed_file(spark, tmp_path):
    path = tmp_path / "leitos.csv"
    # made-up bed snapshot rows with accented names, encoded as the published file is
    path.write_bytes("COMP,UF,MUNICIPIO,CNES\n202402,SP,SÃO PAULO,0100123\n".encode("latin-1"))
    row = read_bed_csv(spark, str(path)).first()
    assert (row.MUNICIPIO, row.COMP, row.CNES) == ("SÃO PAULO", 202402, "0100123")


def test_optional_dimension(spark, tmp_path):
    assert read_dimension_csv(spark, str(tmp_path / "missing.csv"), "uf string, n bigint") is None
    path = tmp_path / "pop.csv"
    path.write_text("uf,n\nSP,10\n")
    assert read_dimension_csv(spark, str(path), "uf string, n bigint").first().n == 10


def test_state_lookup(spark):
    assert scope_for("rj").state_code == "33"
    assert spark.range(1).select(state_of(F.lit("350000")).alias("s")).first().s == "35"


def test_shuffle_partitions_follow_cores_and_shuffled_volume():
    from carepulse.plans.settings import cluster_settings

    def partitions(*sizes):
        return int(cluster_settings(*sizes)["spark.sql.shuffle.partitions"])

    assert (partitions(64), partitions(8000), partitions(64, 1024**4)) == (200, 16000, 4096)
