"""Rounding, tie-breaking and volume laws of the gold tables, on hand-built and landed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.functions.rounding import mean_micros_half_up, micros, ratio_half_up
from carepulse.operators import gold, reports
from carepulse.plans.layers import Layers


def test_half_up_from_exact_quotient(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (5, 0), (None, 3), (-1, 8)], "a long, b long")
    got = [r.r for r in df.select(ratio_half_up(F.col("a"), F.col("b"), 2).alias("r")).collect()]
    assert got == [0.58, 0.13, None, None, -0.13]


def test_money_mean_is_exact_at_ties(spark):
    # two amounts whose mean is exactly half a cent
    df = spark.createDataFrame([(1.00,), (1.01,)], "amount double")
    r = df.agg(mean_micros_half_up(F.sum(micros("amount")), F.count("amount"), 2).alias("m")).first()
    assert r.m == 1.01


def test_dominant_chapter_ties_to_smallest_label(spark):
    cells = spark.createDataFrame(
        [("B", 1, 5), ("A", 1, 5), ("C", 1, 2), ("Z", 2, 1)], "chapter string, municipality_id int, admissions bigint"
    )
    got = {r.municipality_id: (r.dominant_chapter, r.dominant_share) for r in gold.dominant_chapter(cells).collect()}
    assert got == {1: ("A", 0.417), 2: ("Z", 1.0)}


def test_top_pressure_ties_by_municipality(spark):
    ind = spark.createDataFrame(
        [(3, 10, 5, 2.0), (1, 10, 5, 2.0), (2, 1, None, None), (4, 30, 10, 3.0)],
        "municipality_id int, admissions bigint, beds bigint, pressure double",
    )
    got = [(r.rank, r.municipality_id) for r in reports.top_pressure(ind, n=3).collect()]
    assert got == [(1, 4), (2, 1), (3, 3)]


def test_counts_sum_to_silver_rows(spark, small):
    layers = Layers(spark, small)
    n = layers.admissions.count()
    with_municipality = layers.admissions.filter(F.col("municipality_id").isNotNull()).count()
    for table in (layers.seasonality, layers.chapter_summary, layers.by_month):
        assert table.agg(F.sum("admissions")).first()[0] == n
    assert layers.volume.agg(F.sum("admissions")).first()[0] == with_municipality
    assert layers.by_municipality.agg(F.sum("admissions")).first()[0] == with_municipality
    shares = layers.dominant.agg(F.min("dominant_share"), F.max("dominant_share")).first()
    assert 0 < shares[0] and shares[1] <= 1
