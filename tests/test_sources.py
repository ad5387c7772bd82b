"""Registry pages, population sheets and parsing rules on small hand-built rows."""

from __future__ import annotations

import json

import pytest

from carepulse.functions.chapters import UNCLASSIFIED, chapter_of
from carepulse.functions.parse import compact_date, decimal_number, whole_number
from carepulse.operators import stats
from carepulse.sources import registry, sheets

PAGE_SCHEMA = "crawl_id string, page_no int, body string, fetched_at timestamp"


def _rec(cnes, uf=35, **extra):
    r = {"codigo_cnes": cnes, "codigo_uf": uf, "codigo_municipio": 355030, "nome_fantasia": f"H{cnes}"}
    r.update(extra)
    return r


def _pages(spark, crawl, bodies):
    rows = [(crawl, i, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_page_walk_stops_at_repeated_page(spark):
    # made-up registry pages: the third page repeats the second one's first record
    p0 = json.dumps({"estabelecimentos": [_rec(1), _rec(2, uf=33)]})
    p1 = json.dumps([_rec(3), _rec(4)])
    p2 = json.dumps([{"codigo_uf": 35, "codigo_cnes": 3, "nome_fantasia": "H3", "codigo_municipio": 355030}])
    p3 = json.dumps([_rec(5)])
    out = registry.ingest_registry(_pages(spark, "c1", [p0, p1, p2, p3])).collect()
    assert sorted(r.codigo_cnes for r in out) == [1, 3, 4]


def test_page_walk_stops_at_empty_page_and_keeps_other_crawls(spark):
    a = _pages(spark, "a", [json.dumps([_rec(1)]), json.dumps([]), json.dumps([_rec(2)])])
    b = _pages(spark, "b", ["  \n" + json.dumps({"estabelecimentos": [_rec(7)]}, indent=2)])
    out = registry.ingest_registry(a.unionByName(b)).collect()
    assert sorted((r.crawl_id, r.codigo_cnes) for r in out) == [("a", 1), ("b", 7)]


def test_page_walk_stops_after_quota(spark):
    bodies = [json.dumps([_rec(100 * p + i) for i in range(200)]) for p in range(3)]
    out = registry.ingest_registry(_pages(spark, "q", bodies))
    assert out.count() == 400  # the page reaching 300 is kept whole, the next is not read


def test_flatten_reads_nested_and_escaped_fields(spark):
    body = '[{"codigo_cnes": 9, "codigo_uf": 35, "nome_fantasia": "S\\u00e3o Jos\\u00e9", "natureza_organizacao": {"codigo": "1023"}}]'
    row = registry.flatten_pages(_pages(spark, "n", [body])).first()
    assert row.nome_fantasia == "São José" and row.natureza_codigo == "1023" and row.position == 0


SHEET_SCHEMA = "sheet_id string, row_no int, cells array<string>"


def _sheet(spark, header, rows, sheet="s1"):
    # made-up population sheet: a title row, a blank row, the header, data rows and a footer
    data = [(sheet, 1, ["ESTIMATIVAS DA POPULAÇÃO RESIDENTE NOS MUNICÍPIOS BRASILEIROS COM DATA DE REFERÊNCIA"]), (sheet, 2, [None])]
    data.append((sheet, 3, header))
    data += [(sheet, 4 + i, r) for i, r in enumerate(rows)]
    data.append((sheet, 4 + len(rows), ["Fonte: estimativas", None, None, None, None]))
    return spark.createDataFrame(data, SHEET_SCHEMA)


def test_population_from_sheet(spark):
    df = _sheet(
        spark,
        ["CÓD. UF", "UF", "COD. MUNIC", "NOME DO MUNICÍPIO", "POPULAÇÃO\nESTIMADA"],
        [["35", "SP", "50308", "São Paulo", "11451999"], ["35", "SP", "100", "Adamantina", "33894(2)"], ["33", "RJ", "4557", "Rio", "6211223"]],
    )
    layout = sheets.sheet_layout(df).first()
    assert (layout.header_row, layout.state_pos, layout.state_code_pos) == (3, 2, 1)
    out = sheets.build_population(df).collect()
    assert [(r.codigo_municipio, r.populacao_estimada) for r in out] == [(355030, 11451999)]


def test_changed_layout_fails_loudly(spark):
    df = _sheet(spark, ["UF", "COD. UF", "NOME", "MUNICÍPIO", "HABITANTES"], [["SP", "35", "x", "y", "1"]])
    with pytest.raises(ValueError, match="population_pos"):
        sheets.sheet_layout(df)


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [("007", "1234.56", "20240229", "j18"), ("-1", "NaN", "20240231", " J18"), ("x", "1.234,56", "2024021", "D49"),
         ("", "-3", None, "H60"), (None, None, "20241301", None)],
        "s string, v string, d string, c string",
    )
    got = df.select(whole_number("s").alias("s"), decimal_number("v").alias("v"), compact_date("d").alias("d"), chapter_of("c").alias("c")).collect()
    assert [r.s for r in got] == [7, -1, None, None, None]
    assert [r.v for r in got] == [1234.56, None, None, -3.0, None]
    assert [str(r.d) if r.d else None for r in got] == ["2024-02-29", None, None, None, None]
    assert got[0].c == "Doenças do aparelho respiratório"
    assert got[1].c == UNCLASSIFIED and got[2].c == UNCLASSIFIED and got[4].c == UNCLASSIFIED
    assert got[3].c == "Doenças do ouvido"


def test_approximate_quantiles_within_tolerance(spark, small):
    from carepulse.plans.queries import Layers

    silver = Layers(spark, small).admissions
    approx = stats.stay_distribution(silver).first()
    stays = sorted(r.stay_days for r in silver.select("stay_days").collect())
    n = len(stays)
    for q, v in ((0.5, approx.p50), (0.9, approx.p90), (0.99, approx.p99)):
        at_most = sum(1 for s in stays if s <= v)
        above = sum(1 for s in stays if s > v)
        assert at_most >= (q - 0.01) * n and above <= (1 - q + 0.01) * n
    assert approx.long_stays == sum(1 for s in stays if s > 90)
