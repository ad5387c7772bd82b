"""Pressure profiles and the pressure model on small made-up tables with planted structure."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from carepulse.operators import models

SCHEMA = (
    "municipality_id int, pressure double, beds bigint, avg_stay_days double, facilities bigint, "
    "public_bed_share double, dominant_share double, municipality_name string"
)


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up municipalities in three well separated groups, plus one incomplete row."""
    rng = random.Random(7)
    rows = []
    centres = [(120.0, 20, 3.0), (40.0, 200, 5.0), (5.0, 900, 9.0)]
    i = 0
    for p, b, s in centres:
        for _ in range(20):
            i += 1
            rows.append(
                (
                    i,
                    p + rng.uniform(-2, 2),
                    b + rng.randint(-5, 5),
                    s + rng.uniform(-0.3, 0.3),
                    rng.randint(1, 9),
                    rng.uniform(0.2, 0.9),
                    rng.uniform(0.1, 0.6),
                    f"Cidade {i}",
                )
            )
    rows.append((999, None, 10, 4.0, 1, 0.5, 0.5, "Sem leitos"))
    return spark.createDataFrame(rows, SCHEMA)


def test_profiles_follow_pressure(planted):
    clusters = models.cluster_municipalities(planted).collect()
    assert len(clusters) == 60  # the incomplete row is dropped
    by_id = {r.municipality_id: r for r in clusters}
    assert by_id[1].profile == models.HIGH_PRESSURE
    assert by_id[30].profile == models.BALANCED
    assert by_id[55].profile == models.IDLE_CAPACITY
    # each planted group is one cluster
    for lo in (1, 21, 41):
        assert len({by_id[j].cluster for j in range(lo, lo + 20)}) == 1


def test_profile_summary_and_candidates(planted):
    clusters = models.cluster_municipalities(planted)
    summary = models.profile_summary(clusters).collect()
    assert [r.profile_rank for r in summary] == [1, 2, 3]
    assert sum(r.members for r in summary) == 60
    assert summary[0].mean_pressure > summary[1].mean_pressure > summary[2].mean_pressure
    cands = models.transfer_candidates(clusters, planted).collect()
    senders = [r for r in cands if r.role == "sender"]
    receivers = [r for r in cands if r.role == "receiver"]
    assert len(senders) == 8 and len(receivers) == 8
    assert [r.position for r in senders] == list(range(1, 9))
    assert all(r.pressure > 100 for r in senders) and all(r.pressure < 10 for r in receivers)
    members = models.profile_members(clusters, planted, "ociosa").collect()
    assert len(members) == 20
    assert models.profile_members(clusters, planted, "pressao").count() == 0


def test_standardized_moments(planted):
    z = models.standardize_features(planted)
    stats = z.agg(*[F.avg(c).alias(f"m{c}") for c in z.columns[1:]], *[F.var_pop(c).alias(f"v{c}") for c in z.columns[1:]]).first()
    for c in z.columns[1:]:
        assert abs(stats[f"m{c}"]) < 1e-9
        assert abs(stats[f"v{c}"] - 1) < 1e-9


def test_constant_feature_standardizes_to_zero(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "municipality_id int, x double")
    assert [r.z_x for r in models.standardized(df, ["x"]).collect()] == [0.0, 0.0]


def test_holdout_split_is_stable(spark, planted):
    base = planted.filter(F.col("pressure").isNotNull())
    a = {r.municipality_id: r.side for r in models.holdout_split(base).collect()}
    b = {r.municipality_id: r.side for r in models.holdout_split(base.repartition(7)).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * 60)


def test_planted_cause_ranks_first(spark):
    """Made-up rows where pressure follows the mean stay; the other features are noise."""
    rng = random.Random(11)
    rows = []
    for i in range(1, 121):
        stay = rng.uniform(1, 10)
        rows.append((i, 10 * stay + rng.uniform(-1, 1), 100, stay, rng.randint(1, 9), rng.uniform(0, 1), rng.uniform(0, 1), None))
    base = spark.createDataFrame(rows, SCHEMA)
    report = {r.feature: r for r in models.explain_pressure(base).collect()}
    assert report["avg_stay_days"].importance_rank == 1
    assert report["avg_stay_days"].direction == "aumenta"
    assert abs(sum(r.importance for r in report.values()) - 1) < 1e-6
    metrics = models.pressure_model_metrics(base).first()
    assert metrics.train_rows == 96 and metrics.test_rows == 24
    assert metrics.r2 > 0.8
    preds = models.pressure_predictions(base).collect()
    manual_mae = sum(abs(r.actual - r.predicted) for r in preds) / len(preds)
    assert abs(manual_mae - metrics.mae) < 1e-9


def test_correlation_of_constant_feature_is_null(spark):
    rows = [(i, float(i), 10, 2.0, i, 0.5, 0.1 * i, None) for i in range(1, 6)]
    base = spark.createDataFrame(rows, SCHEMA)
    out = {r.feature: r for r in models.target_correlation(base).collect()}
    assert out["avg_stay_days"].correlation is None and out["avg_stay_days"].direction is None
    assert out["facilities"].direction == "aumenta"
    assert abs(out["facilities"].correlation - 1) < 1e-9


def test_fits_repeat_exactly(spark, planted):
    base = planted.filter(F.col("pressure").isNotNull())
    p1 = sorted(map(tuple, models.pressure_predictions(base).collect()))
    p2 = sorted(map(tuple, models.pressure_predictions(base.repartition(3)).collect()))
    assert p1 == p2
    c1 = {r.municipality_id: r.profile for r in models.cluster_municipalities(planted).collect()}
    c2 = {r.municipality_id: r.profile for r in models.cluster_municipalities(planted.repartition(5)).collect()}
    assert c1 == c2
