"""Facility registry pages: parse landed API responses into records.

Each landed page is one JSON text: either an object holding the records
under ``estabelecimentos`` or a bare array. Parsing is ``from_json`` with
a declared schema, so it runs inside Spark's JSON reader and decodes
escapes; the page walk of a crawl (stop at an empty or repeated page, at
most 100 pages, stop once enough state records are kept) is a window over
the per-page summaries of each crawl, which hold at most a few hundred
rows per crawl whatever the size of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

NATURE = StructType([StructField("codigo", StringType())])

RECORD = StructType(
    [
        StructField("codigo_cnes", LongType()),
        StructField("codigo_uf", IntegerType()),
        StructField("codigo_municipio", LongType()),
        StructField("nome_fantasia", StringType()),
        StructField("bairro_estabelecimento", StringType()),
        StructField("estabelecimento_possui_atendimento_hospitalar", IntegerType()),
        StructField("estabelecimento_possui_centro_cirurgico", IntegerType()),
        StructField("latitude_estabelecimento_decimo_grau", DoubleType()),
        StructField("longitude_estabelecimento_decimo_grau", DoubleType()),
        StructField("natureza_organizacao", NATURE),
    ]
)

RECORD_FIELDS = [
    "codigo_cnes",
    "codigo_municipio",
    "nome_fantasia",
    "bairro_estabelecimento",
    "estabelecimento_possui_atendimento_hospitalar",
    "estabelecimento_possui_centro_cirurgico",
    "latitude_estabelecimento_decimo_grau",
    "longitude_estabelecimento_decimo_grau",
]

# Pages of a crawl that count, and the number of state records after which a crawl ends.
MAX_PAGES = 100
ENOUGH_RECORDS = 300


def _is_object(body: Column) -> Column:
    """True when the text, after any leading white space (line breaks included), opens an object."""
    return body.rlike(r"^\s*\{")


def page_records(body: Column, schema) -> Column:
    """The records of a page body as an array typed by ``schema`` (NULL when unparseable)."""
    wrapped = StructType([StructField("estabelecimentos", ArrayType(schema))])
    return F.when(_is_object(body), F.from_json(body, wrapped).getField("estabelecimentos")).otherwise(
        F.from_json(body, ArrayType(schema))
    )


def _first_record(body: Column) -> Column:
    """A page's first record as text that tells values of different types apart but not orders of keys, at any depth.

    A variant holds the keys of every object in sorted order. A page without records gives NULL.
    """
    page = F.try_parse_json(body)
    path = F.when(_is_object(body), F.lit("$.estabelecimentos[0]")).otherwise(F.lit("$[0]"))
    return F.to_json(F.try_variant_get(page, path, "variant"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record occurrence of every page: crawl_id, page_no, position and the record fields."""
    exploded = pages.select(
        "crawl_id", "page_no", F.posexplode_outer(page_records(F.col("body"), RECORD)).alias("position", "r")
    ).filter(F.col("r").isNotNull())
    return exploded.select(
        "crawl_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        F.col("r.codigo_cnes").alias("codigo_cnes"),
        F.col("r.codigo_uf").alias("codigo_uf"),
        F.col("r.codigo_municipio").alias("codigo_municipio"),
        F.col("r.nome_fantasia").alias("nome_fantasia"),
        F.col("r.bairro_estabelecimento").alias("bairro_estabelecimento"),
        F.col("r.latitude_estabelecimento_decimo_grau").alias("latitude_estabelecimento_decimo_grau"),
        F.col("r.longitude_estabelecimento_decimo_grau").alias("longitude_estabelecimento_decimo_grau"),
        F.col("r.natureza_organizacao.codigo").alias("natureza_codigo"),
    )


def _first_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """The first `max_pages` pages of each crawl by number; later ones are never parsed."""
    order = Window.partitionBy("crawl_id").orderBy("page_no")
    counted = pages.select("crawl_id", "page_no", F.row_number().over(order).alias("seq"))
    counted = counted.filter(F.col("seq") <= max_pages).select("crawl_id", "page_no")
    return pages.join(counted, ["crawl_id", "page_no"], "left_semi")


def _walked(summary: DataFrame, by: list[str], max_pages: int, enough: int) -> DataFrame:
    """The pages that the walk of each crawl keeps, from their summaries; one walk for each value of `by`."""
    order = Window.partitionBy(*by).orderBy("page_no")
    walk = summary.select(
        "*",
        F.row_number().over(order).alias("seq"),
        F.lag("first").over(order).alias("prev_first"),
    ).filter(F.col("seq") <= max_pages)
    walk = walk.withColumn(
        "stop", (F.col("n") == 0) | (F.col("prev_first").isNotNull() & (F.col("first") == F.col("prev_first")))
    )
    running = Window.partitionBy(*by).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    walk = walk.select(
        "*",
        F.coalesce(F.max(F.col("stop").cast("int")).over(running), F.lit(0)).alias("stopped_before"),
        F.coalesce(F.sum("n_state").over(running), F.lit(0)).alias("kept_before"),
    )
    return walk.filter(
        ~F.col("stop") & (F.col("stopped_before") == 0) & (F.col("kept_before") < enough)
    ).select(*by, "page_no")


def kept_pages(
    pages: DataFrame, state_code: int = 35, max_pages: int = MAX_PAGES, enough: int = ENOUGH_RECORDS
) -> DataFrame:
    """(crawl_id, page_no) of the pages a crawl walk keeps.

    Within each crawl, in page order and over its first ``max_pages`` pages
    (later ones are dropped by number, unparsed): stop before a page with no
    records or whose first record equals the previous page's first record;
    stop after the page at which the state records kept reach ``enough``.
    """
    records = page_records(F.col("body"), RECORD)
    summary = _first_pages(pages, max_pages).select(
        "crawl_id",
        "page_no",
        F.coalesce(F.size(records), F.lit(0)).alias("n"),
        F.coalesce(F.size(F.filter(records, lambda r: r["codigo_uf"] == state_code)), F.lit(0)).alias("n_state"),
        _first_record(F.col("body")).alias("first"),
    )
    return _walked(summary, ["crawl_id"], max_pages, enough)


def ingest_registries(
    pages: DataFrame, state_codes: list[int], max_pages: int = MAX_PAGES, enough: int = ENOUGH_RECORDS
) -> DataFrame:
    """The records that ``ingest_registry`` gives for each of several states, with their ``codigo_uf``.

    Every page is parsed once for the summaries and once for the records, however many states there are.
    """
    known = _first_pages(pages, max_pages)
    records = known.select("crawl_id", "page_no", F.posexplode_outer(page_records(F.col("body"), RECORD)).alias("pos", "r"))
    counts = records.groupBy("crawl_id", "page_no", F.col("r.codigo_uf").alias("codigo_uf")).agg(F.count("pos").alias("n_state"))
    sizes = counts.groupBy("crawl_id", "page_no").agg(
        F.sum("n_state").alias("n"), F.map_from_entries(F.collect_list(F.when(F.col("codigo_uf").isNotNull(), F.struct("codigo_uf", "n_state")))).alias("by_state")
    )
    firsts = known.select("crawl_id", "page_no", _first_record(F.col("body")).alias("first"))
    summary = firsts.join(sizes, ["crawl_id", "page_no"]).withColumn("codigo_uf", F.explode(F.array(*map(F.lit, state_codes))))
    summary = summary.withColumn("n_state", F.coalesce(F.try_element_at("by_state", F.col("codigo_uf")), F.lit(0)))
    keep = _walked(summary, ["crawl_id", "codigo_uf"], max_pages, enough)
    found = records.withColumn("codigo_uf", F.col("r.codigo_uf")).join(keep, ["crawl_id", "page_no", "codigo_uf"], "left_semi")
    return found.select("codigo_uf", "crawl_id", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])


def ingest_registry(pages: DataFrame, state_code: int = 35) -> DataFrame:
    """The state's facility records of each crawl after the page walk, flattened."""
    keep = kept_pages(pages, state_code)
    kept = pages.join(keep, ["crawl_id", "page_no"], "left_semi")
    exploded = kept.select("crawl_id", "page_no", F.posexplode(page_records(F.col("body"), RECORD)).alias("pos", "r"))
    state = exploded.filter(F.col("r.codigo_uf") == state_code)
    return state.select("crawl_id", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS])


def facility_registry(bronze_registry: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Silver registry: the landed records under the analysis' column names; `within` columns come along."""
    return bronze_registry.select(
        *within,
        "crawl_id",
        F.col("codigo_cnes").alias("facility_id"),
        F.col("nome_fantasia").alias("trade_name"),
        F.col("codigo_municipio").alias("municipality_id"),
        F.col("bairro_estabelecimento").alias("district"),
        F.col("estabelecimento_possui_atendimento_hospitalar").alias("has_inpatient_care"),
        F.col("estabelecimento_possui_centro_cirurgico").alias("has_surgery"),
        F.col("latitude_estabelecimento_decimo_grau").alias("latitude"),
        F.col("longitude_estabelecimento_decimo_grau").alias("longitude"),
    )
