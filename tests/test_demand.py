"""Demand, occupancy and relief reports on hand-built rows with results worked out by hand."""

from __future__ import annotations

import datetime
import re

import pytest

from carepulse.operators import demand, occupancy, relief


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_resubmissions_look_both_ways(spark):
    rows = spark.createDataFrame(
        [
            ("1", "2023", "12", 10.0),
            ("1", "2024", "01", 12.5),  # another amount a month later, over the turn of the year
            ("1", "2024", "03", 12.5),  # equal to January, different from December
            ("2", "2024", "01", 5.0),
            ("2", "2024", "03", 5.0),  # repeated with the same amount
            ("3", "2024", "01", 1.0),
            ("3", "2024", "01", 2.0),  # different amounts within a month don't count
            ("3", "2024", "01", 2.0),
        ],
        "N_AIH string, period_year string, period_month string, amount double",
    )
    assert _rows(demand.resubmission_report(rows), "*") == [
        ("2023", "12", 1, 10.0, 0, 0.0, 1, 10.0),
        ("2024", "01", 5, 22.5, 1, 12.5, 0, 0.0),
        ("2024", "03", 2, 17.5, 1, 12.5, 0, 0.0),
    ]


def test_growth_counts_quiet_months_as_zero_and_missing_ones_not_at_all(spark):
    cells = spark.createDataFrame(
        [
            (1, "a", "01", 2),
            (1, "a", "02", 4),
            (1, "a", "04", 8),  # two more each month, with March missing everywhere
            (1, "b", "01", 3),  # nothing in February and April
            (2, "b", "02", 5),
            (None, "b", "03", 9),  # doesn't make March a month with admissions
        ],
        "municipality_id int, chapter string, period_month string, admissions bigint",
    )
    found = {(r[0], r[1]): tuple(r[2:]) for r in demand.demand_growth(cells).collect()}
    assert found[1, "a"] == (14, 2.0, 0.429)
    assert found[1, "b"] == (3, -0.86, -0.857)  # slope -6/7
    assert found[1, None] == (17, 1.14, 0.202)  # slope 8/7, mean 17/3
    assert found[2, None] == found[2, "b"] == (5, -0.36, -0.214)  # slope -5/14
    one = demand.demand_growth(cells.filter("period_month = '01'")).filter("chapter = 'a'").first()
    assert (one.admissions, one.monthly_change, one.growth_rate) == (2, None, None)


def test_avoidable_codes_and_their_ends(spark):
    assert demand.code_prefixes("A08-A10 G000 J153-J154") == ["A08", "A09", "A10", "G000", "J153", "J154"]
    codes = ["A00", "a099", "A10", " A00", "G000", "G001", "J153", "J155", "J159", "E64", "E5", "", None, "I68", "K922"]
    rows = spark.createDataFrame([(7, c) for c in codes] + [(None, "A00")], "residence_municipality_id int, diagnosis string")
    people = spark.createDataFrame([(7, "x", 3000)], "codigo_municipio bigint, nome_municipio string, populacao_estimada bigint")
    assert _rows(demand.avoidable_admissions(rows, people), "*") == [(7, 15, 7, 0.467, 3000, 2.33)]
    assert demand.avoidable_admissions(rows, None).first().avoidable_per_1000 is None


def test_expected_stays_come_from_patients_alike(spark):
    rows = spark.createDataFrame(
        [(1, "a", "f", 31, 2), (1, "a", "f", 39, 4), (2, "a", "f", 35, 9), (None, "a", "f", 30, 1), (2, "a", "f", None, 6), (3, "b", "m", 1, 0)],
        "facility_id int, chapter string, sex string, age int, stay_days int",
    )
    assert _rows(demand.case_mix_stay(rows), "*") == [(1, 2, 6, 8.0, 0.75), (2, 2, 15, 10.0, 1.5), (3, 1, 0, 0.0, None)]


def _day(text):
    return datetime.date.fromisoformat(text) if text else None


def test_beds_are_counted_once_a_day(spark):
    stays = [
        (1, "a", "2023-12-30", "2024-01-03"),  # two days in January
        (1, "a", "2024-01-02", "2024-01-05"),  # overlaps: three more days
        (1, "a", "2024-01-02", "2024-01-05"),
        (1, "b", "2024-01-04", "2024-01-04"),  # leaves on the same day: one day, the peak
        (1, "c", "2024-02-28", "2024-03-02"),  # a leap year: two days in February, one in March
        (1, "d", "2024-01-09", "2024-01-08"),  # leaves before coming
        (1, "e", None, "2024-01-08"),
        (None, "f", "2024-01-01", "2024-01-08"),
        (2, "g", "2023-05-01", "2025-02-01"),  # all year
    ]
    rows = spark.createDataFrame([(f, a, _day(x), _day(y)) for f, a, x, y in stays], "facility_id int, N_AIH string, admitted_on date, discharged_on date")
    beds = spark.createDataFrame(
        [("0001", 202401, 3), ("1", 202401, None), ("1", 202401, 5), ("1", 202402, None), ("1", 202403, 0), ("1", 202404, 2), ("x", 202401, 9)],
        "CNES string, COMP int, LEITOS_EXISTENTES int",
    )
    found = occupancy.bed_occupancy(rows, beds, 2024)
    assert _rows(found.filter("facility_id = 1"), "year_month", "patient_days", "peak_patients", "beds", "occupancy") == [
        (202401, 5, 2, 4.0, 5 / 124),
        (202402, 2, 1, None, None),
        (202403, 1, 1, 0.0, None),
        (202404, 0, 0, 2.0, 0.0),
    ]
    whole = found.filter("facility_id = 2")
    assert whole.count() == 12
    assert whole.groupBy().sum("patient_days").first()[0] == 366


def test_more_stays_are_dealt_to_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(occupancy, "STAYS_PER_TASK", 3)
    rows = [(k % 4, str(k // 2), _day("2024-01-01"), _day("2024-01-03")) for k in range(40)]
    rows = spark.createDataFrame(rows, "facility_id int, N_AIH string, admitted_on date, discharged_on date")
    found = occupancy.bed_occupancy(rows, spark.createDataFrame([], "CNES string, COMP int, LEITOS_EXISTENTES int"), 2024)
    assert _rows(found, "facility_id", "patient_days", "peak_patients") == [(k, 20, 10) for k in range(4)]
    found.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(facility_id#\d+, N_AIH#\d+, 14\)", plan)
    assert re.search(r"hashpartitioning\(facility_id#\d+, 14\)", plan)


def test_readmissions_need_another_authorisation_within_30_days(spark):
    stays = [
        ("1", 1, "2024-01-01", "2024-01-10", "p", None),
        ("2", 2, "2024-02-09", "2024-02-10", "p", None),  # 30 days after the first
        ("3", 1, "2024-02-10", "2024-02-20", "p", "1"),  # on the day of discharge: a transfer; fatal
        ("4", 2, "2024-01-01", "2024-01-05", "q", None),
        ("4", 2, "2024-01-07", "2024-01-09", "q", None),  # the same authorisation
        ("5", 2, "2024-02-09", "2024-02-10", "", None),  # unknown birth date
    ]
    rows = spark.createDataFrame(
        [(a, f, _day(x), _day(y), born, "1", "c", died) for a, f, x, y, born, died in stays + stays[:1]],
        "N_AIH string, facility_id int, admitted_on date, discharged_on date, NASC string, SEXO string, CEP string, MORTE string",
    )
    assert _rows(occupancy.readmissions(rows), "*") == [(1, 1, 1, 1.0), (2, 3, 0, 0.0)]


@pytest.mark.parametrize("cell", [16.0, 2000.0])
def test_relief_crosses_the_date_line_and_the_pole(spark, monkeypatch, cell):
    monkeypatch.setattr(relief, "FIRST_CELL_KM", cell)
    places = [(1, 0.0, 179.95), (2, 0.0, -179.95), (3, 0.0, 179.0), (4, 89.9, 0.0), (5, 89.9, 180.0), (6, 0.0, 179.95)]
    pressures = [(1, 9.0), (2, 1.0), (3, 2.0), (4, 5.0), (5, 4.0), (6, 9.0), (7, 0.5)]
    found = relief.relief_facilities(
        spark.createDataFrame([(i, p, 10 * i) for i, p in pressures], "facility_id int, pressure double, beds bigint"),
        spark.createDataFrame(places, "facility_id int, latitude double, longitude double"),
        n=2,
    )
    # One degree is 111.19 km; facility 7 has no place, and 1 and 6 have the same pressure.
    assert _rows(found, "facility_id", "position", "relief_facility_id", "relief_beds", "distance_km") == [
        (1, 1, 2, 20, 11.1),
        (1, 2, 3, 30, 105.6),
        (3, 1, 2, 20, 116.8),
        (4, 1, 5, 50, 22.2),
        (4, 2, 2, 20, 10018.7),
        (5, 1, 2, 20, 9996.4),
        (5, 2, 3, 30, 9996.4),
        (6, 1, 2, 20, 11.1),
        (6, 2, 3, 30, 105.6),
    ]
