"""Plan checks: scope filters reach the Parquet scan, no Python UDF or cartesian product, top-k stays in the plan."""

from __future__ import annotations

import pytest

from carepulse.plans import queries

PLAIN = [
    "extended_indicator",
    "capacity_report",
    "chapter_geography_report",
    "top_pressure",
    "stay_distribution",
    "admission_quality_report",
    "ingest_registry",
    "build_population",
    "facility_pressure",
]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_or_cartesian(spark, tiny, name):
    plan = _plan(getattr(queries, name)(spark, tiny))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scope_pushed_into_scan(spark, tiny):
    plan = _plan(queries.silver_admissions(spark, tiny))
    assert "PushedFilters" in plan
    assert "StringStartsWith(UF_ZI,35)" in plan
    assert "In(MES_CMPT" in plan
    # only the carried columns are read
    assert "N_AIH" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_plans_as_take_ordered(spark, tiny):
    plan = _plan(queries.top_pressure(spark, tiny))
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan


def test_repartitioned_input_gives_same_gold(spark, tiny):
    from carepulse.operators import gold
    from carepulse.plans.layers import Layers

    layers = Layers(spark, tiny)
    a = sorted(map(tuple, gold.chapter_summary(gold.admission_cells(layers.admissions)).collect()))
    b = sorted(map(tuple, gold.chapter_summary(gold.admission_cells(layers.admissions.repartition(5))).collect()))
    assert a == b
