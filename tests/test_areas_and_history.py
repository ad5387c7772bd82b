"""Service areas and the registry's history on hand-built rows with results worked out by hand."""

from __future__ import annotations

import datetime
import json

from carepulse.operators import areas, history
from carepulse.plans import pipeline, queries


def _day(number):
    return datetime.datetime(2024, 1, number)


def test_areas_follow_chains_and_circles(spark):
    flow = spark.createDataFrame(
        [
            (1, 2, 5), (1, 3, 5),  # a tie goes to 2
            (2, 3, 4),  # 1 - 2 - 3
            (3, 3, 9), (3, 6, 1),
            (4, 5, 2), (5, 4, 2),  # a circle; 4 and 5 treat as many, so the smaller code names it
            (7, 8, 3), (8, 9, 1), (8, 8, 1),
        ],
        "residence_municipality_id int, municipality_id int, admissions long",
    )
    placed = areas.municipality_areas(flow)
    assert dict(map(tuple, placed.collect())) == {1: 3, 2: 3, 3: 3, 4: 4, 5: 4, 6: 6, 7: 8, 8: 8, 9: 9}

    bridge = spark.createDataFrame([(10, 1), (10, 3), (11, 2), (12, 4), (13, 99)], "facility_id int, municipality_id int")
    beds = spark.createDataFrame([(10, 7), (11, 3), (12, None), (13, 5)], "facility_id int, beds long")
    found = {r[0]: tuple(r[1:]) for r in areas.service_areas(flow, placed, beds, bridge).collect()}
    assert found == {
        3: (3, 24, 0.958, 10, 2.4),  # 23 of 24; the facility in two places counts once
        4: (2, 4, 1.0, None, None),
        6: (1, 0, None, None, None),
        8: (2, 5, 0.8, None, None),
        9: (1, 0, None, None, None),
    }


def _page(crawl, day, page_no, *records):
    """A made-up registry page; each record is (facility, name, latitude)."""
    body = [{"codigo_cnes": f, "nome_fantasia": n, "latitude_estabelecimento_decimo_grau": x} for f, n, x in records]
    return crawl, page_no, _day(day), json.dumps({"estabelecimentos": body})


PAGES = "crawl_id string, page_no int, fetched_at timestamp_ntz, body string"
FIRST = [_page("a", 1, 0, (1, "One", 1.0), (2, "Two", None), (None, "Nobody", 1.0)), _page("a", 1, 1, (1, "One", 1.0))]
SECOND = [_page("b", 2, 0, (1, "Uno", 1.0), (3, None, None)), ("b", 1, _day(2), "[]"), ("b", 2, _day(2), "not a page")]
THIRD = [_page("c", 3, 0, (1, "One", 1.0), (2, "Two", 0.0), (3, None, None))]
EXPECTED = [
    (1, 1, "One", _day(1), _day(2)),
    (1, 2, "Uno", _day(2), _day(3)),
    (1, 3, "One", _day(3), None),  # a return to the old name is a version of its own
    (2, 1, "Two", _day(1), _day(3)),  # missing from one crawl, then a latitude appears
    (2, 2, "Two", _day(3), None),
    (3, 1, None, _day(2), None),
]


def _versions(df):
    return sorted(tuple(r) for r in df.select("facility_id", "version", "trade_name", "valid_from", "valid_to").collect())


def test_history_of_all_crawls(spark):
    pages = spark.createDataFrame(FIRST + SECOND + THIRD, PAGES)
    assert _versions(history.registry_versions(history.dated_records(pages))) == EXPECTED


def test_history_grows_crawl_by_crawl(spark, tmp_path):
    out = str(tmp_path)
    for crawl in (FIRST, SECOND, THIRD):
        table = pipeline.load_registry_history(spark, spark.createDataFrame(crawl, PAGES), out)
    assert _versions(table) == EXPECTED
    for crawl in (SECOND, FIRST, THIRD):  # again, in any order
        table = pipeline.load_registry_history(spark, spark.createDataFrame(crawl, PAGES), out)
    assert _versions(table) == EXPECTED


def test_an_interrupted_load_leaves_the_history(spark, tmp_path):
    out = str(tmp_path)
    pipeline.load_registry_history(spark, spark.createDataFrame(FIRST + SECOND, PAGES), out)
    (tmp_path / "registry_history-2").mkdir()  # begun and never finished
    table = pipeline.load_registry_history(spark, spark.createDataFrame(THIRD, PAGES), out)
    assert _versions(table) == EXPECTED


def test_written_tables_equal_the_queries(spark, small):
    assert sorted(map(str, pipeline.build_service_areas(spark, small).collect())) == sorted(map(str, queries.service_areas(spark, small).collect()))
    assert sorted(map(str, pipeline.build_registry_history(spark, small).collect())) == sorted(map(str, queries.registry_history(spark, small).collect()))
