"""Flow and registry coverage reports on hand-built rows: unknown codes stay counted and totals add up."""

from __future__ import annotations

from carepulse.operators import coverage, flows

SILVER = "residence_municipality_id int, municipality_id int, stay_days int, amount double"


def _silver(spark):
    return spark.createDataFrame(
        [
            (1, 1, 2, 10.0),  # resident
            (2, 1, 3, 20.0),  # from elsewhere
            (2, 1, 4, 30.0),  # same pair again
            (3, 1, 1, 5.0),  # a second home municipality
            (None, 1, 1, 1.0),  # unknown home
            (1, 2, 6, 2.5),  # treated in the neighbour
            (1, None, 0, 0.0),  # unknown treating municipality
        ],
        SILVER,
    )


def test_pairs_keep_unknown_codes_and_add_up(spark):
    rows = {(r.residence_municipality_id, r.municipality_id): r for r in flows.residence_flow(_silver(spark)).collect()}
    assert sum(r.admissions for r in rows.values()) == 7
    assert rows[(2, 1)].admissions == 2 and rows[(2, 1)].avg_stay_days == 3.5 and rows[(2, 1)].total_amount == 50.0
    assert rows[(1, 1)].from_elsewhere is False
    assert rows[(2, 1)].from_elsewhere is True
    assert rows[(None, 1)].from_elsewhere is None
    assert rows[(1, None)].admissions == 1


def test_inflow_splits_residents_outsiders_and_unknown(spark):
    got = {r.municipality_id: r for r in flows.municipality_inflow(flows.residence_flow(_silver(spark))).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.admissions, one.resident_admissions, one.inflow_admissions, one.unknown_residence) == (5, 1, 3, 1)
    assert one.home_municipalities == 2
    assert one.inflow_share == 0.6
    assert (got[2].inflow_admissions, got[2].inflow_share) == (1, 1.0)


def test_stay_check_compares_only_dated_rows(spark):
    # made-up landing rows: one consistent stay, one off by two days, one without a discharge date,
    # one with a negative stay that the silver rule drops
    scoped = spark.createDataFrame(
        [
            ("RDSP2402.parquet", "20240201", "20240205", "4", "10.00"),
            ("RDSP2402.parquet", "20240201", "20240203", "4", "10.00"),
            ("RDSP2402.parquet", "20240201", "", "4", "10.00"),
            ("RDSP2406.parquet", "20240601", "20240602", "-1", "10.00"),
            ("RDSP2406.parquet", "20240601", "20240601", "0", "0"),
        ],
        "source_file string, DT_INTER string, DT_SAIDA string, DIAS_PERM string, VAL_TOT string",
    )
    got = {r.source_file: r for r in flows.stay_date_consistency(scoped).collect()}
    feb = got["RDSP2402.parquet"]
    assert (feb.admissions, feb.dated, feb.disagreeing, feb.max_gap_days) == (3, 2, 1, 2)
    assert feb.disagreeing_share == 0.5
    jun = got["RDSP2406.parquet"]
    assert (jun.admissions, jun.dated, jun.disagreeing, jun.disagreeing_share, jun.max_gap_days) == (1, 1, 0, 0.0, 0)


def test_registry_match_folds_crawls_and_counts_both_sides(spark):
    capacity = spark.createDataFrame(
        [(10, 100), (11, 50), (12, None), (None, 7), (13, 30)], "facility_id int, beds bigint"
    )
    # made-up registry records: facility 10 in two crawls, only the second with surgery
    registry = spark.createDataFrame(
        [("a", 10, 1, 0), ("b", 10, 1, 1), ("a", 11, 0, 0), ("a", 12, 1, None), ("a", 99, 1, 1), ("a", None, 1, 1)],
        "crawl_id string, facility_id long, has_inpatient_care int, has_surgery int",
    )
    r = coverage.registry_capacity_match(capacity, registry).first()
    assert (r.facilities, r.matched_facilities, r.registry_without_beds) == (4, 3, 1)
    assert (r.beds, r.matched_beds, r.inpatient_beds, r.surgery_beds) == (180, 150, 100, 100)
    assert (r.matched_bed_share, r.inpatient_bed_share, r.surgery_bed_share) == (0.8333, 0.5556, 0.5556)
