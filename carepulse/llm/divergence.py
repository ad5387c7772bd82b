"""Audit of how far the word use of each source strays from that of its language, by iceberg prefix refinement.

Most different words of a corpus are rare, and only those in enough documents matter. They are found without counting
the rare ones: the documents of short byte prefixes are counted first, only the extensions of frequent prefixes are
counted next, and so on until complete terms are left. A prefix is in at least as many documents as each of its terms,
so no frequent term is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.words import pieces, text_bytes
from carepulse.sources.tables import read_table, stored

#: A term counts in a language if at least this many of its documents have it.
LEAST_DOCUMENTS = 30
#: Bytes of the prefixes counted before complete terms.
PREFIXES = (2, 4, 8)
#: Strongest terms listed for each source.
LISTED = 50
#: Added to each count, so that a term that a source lacks has a share too.
PRIOR = 5
#: Shares are whole billionths.
UNIT = 1_000_000_000
#: Bytes of text counted at a time. Larger pieces give fewer rows to add up, but need more memory.
PIECE_BYTES = 1 << 25
#: Shares compared at a time.
BLOCK_SHARES = 200_000

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[ord("A") : ord("Z") + 1] += 32

_COUNTS = ["docs", "uses", *[f"docs_{x}" for x in PREFIXES]]
_TERM_COLUMNS = ", ".join(["lang string", "source string", "term binary", *[f"{x} long" for x in _COUNTS]])


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts, A-Z lower-cased, and the text of each: runs of letters and of bytes outside ASCII."""
    data, cuts = text_bytes(texts)
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = cuts[:-1][np.diff(cuts) > 0]
    begins[firsts] = inside[firsts]  # a term never runs on into the next text
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    letters = _LOWERED[data[inside]]
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(np.flatnonzero(closes) + 1 - starts, out=offsets[1:])
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return found.dictionary_encode(), np.searchsorted(cuts, starts, side="right") - 1


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Documents and uses of each term per language and source.

    `docs_N` is the number of documents of the language with a term of the same first N bytes; only one row of each
    prefix has it. A row without a term stands for each language and source.
    """
    terms, owner = _terms(batch.column("text"))
    places = terms.indices.to_numpy().astype(np.int64)
    groups = pa.StructArray.from_arrays([batch.column("lang").cast(pa.string()), batch.column("source").cast(pa.string())], ["lang", "source"])
    langs = groups.field(0).dictionary_encode()
    lang = langs.indices.to_numpy().astype(np.int64)
    sources = groups.field(1).dictionary_encode()
    group = lang * len(sources.dictionary) + sources.indices.to_numpy()

    size = max(1, len(terms.dictionary))
    pairs, uses = np.unique(owner * size + places, return_counts=True)
    owner, places = pairs // size, pairs % size
    cells, cell = np.unique(group[owner] * size + places, return_inverse=True)
    docs = np.bincount(cell, minlength=len(cells))
    uses = np.bincount(cell, weights=uses, minlength=len(cells)).astype(np.int64)
    alone = np.unique(group)
    cell_group, cell_term = cells // size, cells % size

    columns = [docs, uses]
    for length in PREFIXES:
        prefixes = pc.binary_slice(terms.dictionary, 0, length).dictionary_encode()
        prefix, width = prefixes.indices.to_numpy().astype(np.int64), max(1, len(prefixes.dictionary))
        seen = np.unique(owner * width + prefix[places])
        counts = np.bincount(lang[seen // width] * width + seen % width, minlength=len(langs.dictionary) * width)
        _, first = np.unique(cell_group // len(sources.dictionary) * width + prefix[cell_term], return_index=True)
        own = np.zeros(len(cells), dtype=np.int64)
        own[first] = counts[cell_group[first] // len(sources.dictionary) * width + prefix[cell_term[first]]]
        columns.append(own)

    def column(values: np.ndarray) -> pa.Array:
        values = np.concatenate([values, np.zeros(len(alone), dtype=np.int64)])
        return pa.array(values, mask=values == 0)

    group = np.concatenate([cell_group, alone])
    named = [langs.dictionary.take(pa.array(group // len(sources.dictionary))), sources.dictionary.take(pa.array(group % len(sources.dictionary)))]
    term = terms.dictionary.take(pa.array(np.concatenate([cell_term, np.zeros(len(alone), dtype=np.int64)]), mask=np.arange(len(group)) >= len(cells)))
    return pa.RecordBatch.from_arrays([*named, term.cast(pa.binary()), *map(column, columns)], ["lang", "source", "term", *_COUNTS])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_counted, pieces(batches, PIECE_BYTES))


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of (text, lang, source), to be added up; see `_counted` for the columns."""
    texts = docs.select(*[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("text", "lang", "source")])
    return texts.mapInArrow(_counts, _TERM_COLUMNS)


def _prefix(length: int) -> Column:
    return F.substring("term", 1, length)


def frequent_terms(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term) of the terms in at least `least` documents of a language, refined from short prefixes to whole terms."""
    counts = counts.where("term is not null")
    kept = None
    for length in PREFIXES:
        found = counts.where(F.col(f"docs_{length}").isNotNull())
        if kept is not None:
            found = found.withColumn("prefix", _prefix(shorter)).join(kept, ["lang", "prefix"], "left_semi")
        found = found.groupBy("lang", _prefix(length).alias("prefix")).agg(F.sum(f"docs_{length}").alias("docs"))
        kept, shorter = found.where(F.col("docs") >= least).select("lang", "prefix"), length
    whole = counts.withColumn("prefix", _prefix(shorter)).join(kept, ["lang", "prefix"], "left_semi")
    return whole.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term")


def _share(uses: str, total: str, terms: str) -> Column:
    """1 plus the whole billionths of a term, in exact decimal arithmetic."""
    above = f"cast({UNIT} as decimal(10, 0)) * cast({uses} + {PRIOR} as decimal(20, 0))"
    return F.expr(f"1 + cast(({above}) div cast({total} + {PRIOR} * {terms} as decimal(20, 0)) as long)")


def _distances(key, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of sources over the terms of one block."""
    names = sources.sort_values("source")
    term, terms = pd.factorize(shares["term"])
    table = np.tile(names["absent"].to_numpy(dtype=np.int64), (len(terms), 1))
    table[term, names["source"].searchsorted(shares["source"])] = shares["share"]
    sums = [np.abs(table[:, k + 1 :] - table[:, k : k + 1]).sum(axis=0) for k in range(len(names))]
    one, other = np.triu_indices(len(names), 1)
    names = names["source"].to_numpy()
    return pd.DataFrame({"lang": key[0], "one": names[one], "other": names[other], "value": np.concatenate(sums) if sums else []})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """Compare the sources of each language in (text, lang, source) by the shares of its frequent terms.

    Terms are runs of letters, of which only A-Z are lower-cased; the frequent ones are in at least `least` documents of
    the language. A term's share in a group is 1 + floor(10^9 * (uses + 5) / (uses of all frequent terms + 5 * number of
    those)). Rows of `part`

    * `pair` give, for each source, every other source of the language with their summed difference over all terms,
    * `term` give the source's terms that exceed their share in the whole language most, up to `listed`,

    ranked by value, then by item. Null texts, languages and sources count as empty ones. Repeated rows count each. A
    source without any term takes part; a language without frequent terms has differences of 0. Sources are compared
    all with all, so their number should stay in the thousands.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(frequent_terms(counts, least), "frequent-terms")
    uses = counts.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"))
    uses = stored(uses, "term-uses")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = counts.where("term is null").select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "sources")
    known = uses.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "total", "terms"))

    most = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.first("terms").alias("terms"))
    wide = most.agg(F.max("sources"), F.max(F.col("sources") * F.col("terms"))).first()
    blocks = 1 + (wide[1] or 0) // max(BLOCK_SHARES, (wide[0] or 0) ** 2)
    dealt = known.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "share")
    absent = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)
    beside = groups.select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "source", absent.cast("long").alias("absent"))
    pairs = dealt.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block")).applyInPandas(_distances, "lang string, one string, other string, value long")
    pairs = pairs.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = pairs.select("lang", both.alias("x"), "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")

    whole = uses.groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"))
    whole = whole.join(uses.groupBy("lang").agg(F.sum("uses").alias("all_total")), "lang")
    above = known.join(whole, ["lang", "term"]).withColumn("value", F.col("share") - _share("all_uses", "all_total", "terms"))
    above = above.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(above.select("*", rank).where(F.col("rank") <= listed))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of the documents table compared within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
