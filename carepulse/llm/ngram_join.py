"""Near-duplicate documents by the Jaccard similarity of their word n-grams, found by prefix filtering.

The n-grams of each document are put in one order for the whole corpus, rare ones first. Two sets that are similar
enough must then share an n-gram within the first few of each (the prefix), so only documents that meet in a prefix
are compared, after filters on length, position and the spread of the remaining n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.words import find_words, ngram_codes, pieces, word_codes
from carepulse.operators.components import connected_components
from carepulse.sources.tables import read_table, stored

#: Counters of n-gram frequencies. They only decide the order, never which n-grams count.
COUNTERS = 1 << 20
COUNTER_CHUNK = 1 << 12
#: Hash ranges whose occupation bounds the overlap of two sets.
RANGES = 16
#: Members of an n-gram that all others are compared with first.
LEADS = 3
#: Up to so many document ids, 8 MB, are sent to every executor.
BROADCAST_IDS = 1_000_000

SIGNATURES = "doc_id long, text_code long, n_shingles long, set_code long, spread array<int>, parity binary, chunk int, counts binary"


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Distinct n-gram fingerprints of each text; a shorter text is one n-gram, a text without words has none."""
    words = find_words(texts)
    codes = word_codes(words, lower=True)
    grams = ngram_codes(codes, n)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= n:
            yield np.unique(grams[first : last - n + 1])
        else:
            yield ngram_codes(codes[first:last], max(1, last - first))


def _set_code(grams: np.ndarray) -> int:
    """One code for a whole set, the same for equal sets only."""
    return int(np.bitwise_xor.reduce((grams ^ (grams >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)).astype(np.int64))


def _parity(grams: np.ndarray) -> bytes:
    """For each of at least two places per n-gram, a bit that tells whether an odd number of n-grams falls there.

    Places where two sets differ in it bound the number of n-grams that only one of them has.
    """
    places = 1 << max(6, (2 * len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1, bitorder="little").tobytes()


def _differing(one: bytes, other: bytes) -> int:
    """Places where two sets differ in their parity; the longer one is folded to the length of the shorter."""
    a, b = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _signatures(n: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in pieces(batches):
            sizes, codes, spreads, parities, grams = [], [], [], [], [np.zeros(0, dtype=np.uint64)]
            for own in _ngram_sets(batch.column("text"), n):
                sizes.append(len(own))
                codes.append(_set_code(own))
                spreads.append(np.bincount((own & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES))
                parities.append(_parity(own))
                grams.append(own)
            places = (np.concatenate(grams) >> np.uint64(44)).astype(np.int64)
            seen += np.bincount(places, minlength=COUNTERS).astype(np.uint32)
            nothing = pa.nulls(len(sizes))
            spread = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(spreads or [[]]).astype(np.int32)), RANGES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_code"), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()),
                 spread.cast(pa.list_(pa.int32())), pa.array(parities, pa.binary()), nothing.cast(pa.int32()), nothing.cast(pa.binary())],
                ["doc_id", "text_code", "n_shingles", "set_code", "spread", "parity", "chunk", "counts"],
            )
        if seen.any():
            chunks = COUNTERS // COUNTER_CHUNK
            nothing = pa.nulls(chunks)
            yield pa.RecordBatch.from_arrays(
                [nothing.cast(pa.int64())] * 4 + [nothing.cast(pa.list_(pa.int32())), nothing.cast(pa.binary()), pa.array(range(chunks), pa.int32()),
                 pa.array([x.tobytes() for x in seen.reshape(chunks, -1)], pa.binary())],
                ["doc_id", "text_code", "n_shingles", "set_code", "spread", "parity", "chunk", "counts"],
            )

    return signatures


def _summed_counters(signed: DataFrame) -> np.ndarray:
    """Corpus-wide counters as levels 0 to 31 (half powers of two); their size doesn't depend on the corpus."""

    def add(rows: Iterator) -> Iterator:
        import pandas as pd

        total: dict[int, np.ndarray] = {}
        for frame in rows:
            for chunk, counts in zip(frame["chunk"], frame["counts"]):
                own = np.frombuffer(counts, dtype=np.uint32).astype(np.uint64)
                total[chunk] = total[chunk] + own if chunk in total else own
        yield pd.DataFrame({"chunk": list(total), "counts": [x.tobytes() for x in total.values()]})

    chunks = signed.where("chunk is not null").select("chunk", "counts").repartition("chunk")
    counts = np.zeros(COUNTERS, dtype=np.uint64)
    for row in chunks.mapInPandas(add, "chunk int, counts binary").collect():
        counts[row["chunk"] * COUNTER_CHUNK :][:COUNTER_CHUNK] = np.frombuffer(row["counts"], dtype=np.uint64)
    return np.minimum(np.log2(counts + 1) * 2, 31).astype(np.uint8)


def _ranked(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The n-grams as codes that sort rare-first."""
    level = levels[(grams >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
    return np.sort((level << np.uint64(58)) | (grams & np.uint64((1 << 58) - 1)))


def _prefixes(n: int, percent: int, levels):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            heads, codes, sizes = [np.zeros(0, dtype=np.uint64)], [], []
            for own in _ngram_sets(batch.column("text"), n):
                if len(own):
                    least = -(-percent * len(own) // 100)
                    heads.append(_ranked(own, levels.value)[: len(own) - least + 1])
                    codes.append(_set_code(own))
                    sizes.append(len(own))
            lengths = [len(x) for x in heads[1:]]
            places = np.concatenate([np.arange(x) for x in lengths] or [[]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(heads).view(np.int64)), pa.array(places.astype(np.int32)),
                 pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(np.repeat(np.array(codes, np.int64), lengths))],
                ["gram", "place", "size", "code"],
            )

    return prefixes


def _similar(n: int, percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, texts=("text_a", "text_b")):
            sides = []
            for name in ("text_a", "text_b"):
                texts = batch.column(name).dictionary_encode()  # a text is often in many pairs
                sets = list(_ngram_sets(texts.dictionary, n))
                sides.append([sets[k] for k in texts.indices.to_pylist()])
            linked = []
            for one, other in zip(*sides):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(common * (100 + percent) >= (len(one) + len(other)) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return similar


def _near(percent: int):
    """Pairs that can still be similar, given how many n-grams at least only one of the two has."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy().astype(np.int64) + batch.column("size_b").to_numpy()
            apart = [_differing(*x) for x in zip(*[batch.column(x).to_pylist() for x in ("parity_a", "parity_b")])]
            possible = (sizes - np.array(apart, np.int64)) * (100 + percent) >= 2 * percent * sizes
            yield batch.select(["a", "b", "size_a", "size_b"]).filter(pa.array(possible))

    return near


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs that also pass the filters on how their n-grams spread over hash ranges and places."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("code").alias(side), F.col("spread").alias(f"spread_{side}")), side)
    shared = "aggregate(zip_with(spread_a, spread_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    pairs = pairs.where(f"{100 + percent} * {shared} >= {percent} * (size_a + size_b)").select("a", "b", "size_a", "size_b")
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("code").alias(side), F.col("parity").alias(f"parity_{side}")), side)
    return pairs.select("a", "b", "size_a", "size_b", "parity_a", "parity_b").mapInArrow(_near(percent), "a long, b long, size_a int, size_b int")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(code, text) of some nodes; a list that is known to be short goes to the texts instead of moving them."""
    wanted = stored(wanted.select("code", "doc_id", "text_code"), "ngram-wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    return docs.join(wanted, ["doc_id", "text_code"]).select("code", "text").dropDuplicates(["code"])


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough. Texts are moved, not their sets, which are several times larger."""
    wanted = pairs.select(F.col("a").alias("code")).union(pairs.select("b")).distinct().join(nodes.select("code", "doc_id", "text_code"), "code")
    texts = _texts_of(docs, wanted)
    joined = pairs.select("a", "b").join(texts.select(F.col("code").alias("b"), F.col("text").alias("text_b")), "b")
    joined = joined.join(texts.select(F.col("code").alias("a"), F.col("text").alias("text_a")), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_similar(n, percent), "a long, b long")


def _nodes(rows: DataFrame) -> DataFrame:
    """One row per distinct set, with one of the documents that have it."""
    first = F.min(F.struct("doc_id", "text_code")).alias("first")
    nodes = rows.groupBy(F.col("set_code").alias("code")).agg(first, F.first("spread").alias("spread"), F.first("parity").alias("parity"))
    return stored(nodes.select("code", "first.*", "spread", "parity"), "ngram-nodes")


def _meetings(docs: DataFrame, n: int, percent: int, levels) -> DataFrame:
    """The prefix n-grams that at least two different sets have, with each of those sets."""
    kinds = "gram long, place int, size int, code long"  # what a document's rows share stands together and packs well
    heads = docs.select("text").mapInArrow(_prefixes(n, percent, levels), kinds)
    gram = Window.partitionBy("gram")
    heads = heads.withColumns({"low": F.min("code").over(gram), "high": F.max("code").over(gram)}).where("low <> high")
    return heads.select("gram", "code", "size", (F.col("size") - F.col("place")).alias("left")).distinct()


def _with_leads(meetings: DataFrame) -> DataFrame:
    """Pairs of each member of an n-gram with the most central members, those that meet others in most n-grams."""
    central = meetings.groupBy("code").agg(F.count("*").alias("met"))
    own = F.struct("code", "size", "left").alias("own")
    members = meetings.join(central, "code").select("gram", "met", own)
    order = Window.partitionBy("gram").orderBy(F.desc("met"), "own.code")
    leads = [F.nth_value("own", k + 1).over(order) for k in range(LEADS)]
    return members.select("own", F.array(*leads).alias("leads")).select("own", F.explode("leads").alias("other")).where("own.code <> other.code")


def _between_groups(meetings: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that meet in an n-gram with more members than leads, but are in different groups."""
    own = F.struct("code", "size", "left").alias("own")
    members = meetings.join(groups, F.col("code") == F.col("node"), "left").select("gram", own, F.coalesce("root", "code").alias("root"))
    mixed = members.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
    members = members.join(mixed.where(f"low <> high and members > {LEADS + 1}").select("gram"), "gram", "left_semi")
    others = members.select("gram", F.col("own").alias("other"), F.col("root").alias("other_root"))
    return members.join(others, "gram").where("root <> other_root and own.code < other.code").select("own", "other")


def _can_match(percent: int) -> str:
    """Filters on length and position of a shared n-gram, for two sets `own` and `other`.

    What two sets can share is at most what either has left from their first common n-gram on. Later common ones
    have less left, so a pair may go wherever this fails: it stays at the first one if it can be similar at all.
    """
    return (
        f"100 * least(own.size, other.size) >= {percent} * greatest(own.size, other.size)"
        f" and {100 + percent} * least(own.left, other.left) >= {percent} * (own.size + other.size)"
    )


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    a, b = "if(own.code < other.code, own, other)", "if(own.code < other.code, other, own)"
    return rows.where(_can_match(percent)).selectExpr(f"{a} a", f"{b} b").selectExpr("a.code a", "b.code b", "a.size size_a", "b.size size_b")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Each row of (doc_id, text) with the size of its n-gram set and the smallest doc_id that similarity links reach.

    Two documents link when 100 * (n-grams in both) >= percent * (n-grams in either). Words are compared with A-Z in
    lower case. A text of fewer than n words is a single n-gram; one that is null or without words has none, links
    with nothing and is its own component. Copies of one set count as one node, so their number doesn't matter.
    Repeated rows come back as often as they come in; rows without doc_id keep a null component.

    Documents that meet in an n-gram are first compared with the few most central of them. That joins a group of near
    copies without comparing all its pairs; only documents that are still in different components afterwards are
    compared with each other. So no link between components is missed, and no pair is compared twice. Links within a
    component are not all looked for; `near_duplicate_links` lists them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_code", F.xxhash64("text"))
    signed = stored(docs.mapInArrow(_signatures(n), SIGNATURES), "ngram-signatures")
    levels = docs.sparkSession.sparkContext.broadcast(_summed_counters(signed))
    rows = signed.where("chunk is null").select("doc_id", "n_shingles", "set_code")
    nodes = _nodes(signed.where("n_shingles > 0 and doc_id is not null"))
    known = docs.where("doc_id is not null")

    meetings = stored(_meetings(known, n, percent, levels), "ngram-meetings")
    tried = stored(_plausible(_pairs(_with_leads(meetings), percent), nodes, percent), "ngram-pairs")
    groups = connected_components(_verified(tried, known, nodes, n, percent), "a", "b")
    rest = _plausible(_pairs(_between_groups(meetings, groups), percent), nodes, percent).join(tried, ["a", "b"], "left_anti")
    rest = stored(rest, "ngram-pairs")
    if not rest.isEmpty():
        groups = connected_components(groups.union(_verified(rest, known, nodes, n, percent)), "node", "root")

    groups = nodes.join(groups, F.col("code") == F.col("node"), "left").select("code", "doc_id", F.coalesce("root", "code").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(smallest, "root").select(F.col("code").alias("set_code"), "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(groups, "set_code", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def near_duplicate_links(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Every link between different n-gram sets of (doc_id, text), as (a, b): the smallest doc_id of either set, a < b.

    Links are those of `near_duplicate_groups`, which finds the components without comparing all pairs of a group. Here
    all are compared, so time and result grow with the square of the number of different sets in a group.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("text_code", F.xxhash64("text"))
    signed = stored(docs.mapInArrow(_signatures(n), SIGNATURES), "ngram-signatures")
    levels = docs.sparkSession.sparkContext.broadcast(_summed_counters(signed))
    nodes = _nodes(signed.where("n_shingles > 0"))
    members = stored(_meetings(docs, n, percent, levels), "ngram-meetings").select("gram", F.struct("code", "size", "left").alias("own"))
    met = members.join(members.withColumnRenamed("own", "other"), "gram").where("own.code < other.code")
    links = _verified(stored(_plausible(_pairs(met, percent), nodes, percent), "ngram-pairs"), docs, nodes, n, percent)
    for side in "ab":
        links = links.join(nodes.select(F.col("code").alias(side), F.col("doc_id").alias(f"doc_{side}")), side)
    return links.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table: five-word n-grams, similarity of 0.75 or more."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
