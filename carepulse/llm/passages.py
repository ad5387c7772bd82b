"""Passages that documents share word for word: every repeat after the first document's is found and removed.

A passage is a window of consecutive words. Each window has an anchor, the smallest fingerprint among the short
phrases inside it, so equal windows have equal anchors wherever they stand. Only stretches of text whose anchor occurs
in several documents are looked at further. They are dealt to tasks by anchor; a task confirms which windows recur,
compiles them into an Aho-Corasick automaton of its own and runs its stretches through it to locate every occurrence.
Anchors with very many windows, such as those of a passage that most documents share, would overload a task: their
windows are dealt by their own digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import find_words, ngram_codes, pieces, word_codes
from carepulse.sources.tables import read_table, stored

WINDOW = 13
PHRASE = 5
#: Size of the filter of shared anchors, as a power of two of bits. A fuller filter lets more through, loses nothing.
FILTER_BITS = 27
#: Words of 64 bits in a piece of a filter, as a power of two.
PIECE_BITS = 12
#: An anchor with more windows than this is crowded: its windows are dealt one by one, not all to the same task.
CROWD = 10_000
#: Words that a task looks at together, and more only to complete an anchor that isn't crowded. Each different one gets a
#: character beyond the basic plane, which has 1,048,576 of them: far more than such a portion can hold.
PORTION = 1 << 18
FIRST_SYMBOL = 0x10000
#: Stretches whose windows are sent on together.
SLICE = 1 << 10


def _stretches(texts: pa.Array) -> tuple:
    """Runs of windows with the same anchor: words, anchor, text, first window and end of each run."""
    words = find_words(texts)
    count = len(words.starts) - WINDOW + 1
    if count < 1:
        none = np.zeros(0, dtype=np.int64)
        return words, none.astype(np.uint64), none, none, none
    phrases = ngram_codes(word_codes(words), PHRASE)
    least, reach = phrases, 1
    while 2 * reach <= WINDOW - PHRASE + 1:
        least, reach = np.minimum(least[: len(least) - reach], least[reach:]), 2 * reach
    rest = WINDOW - PHRASE + 1 - reach
    least = np.minimum(least[:count], least[rest : rest + count])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[:count]
    inside = np.arange(count) + WINDOW <= words.bounds[owner + 1]
    changes = np.ones(count + 1, dtype=bool)
    changes[1:-1] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(changes)
    firsts, ends = edges[:-1], edges[1:]
    kept = inside[firsts]
    firsts, ends = firsts[kept], ends[kept]
    return words, least[firsts], owner[firsts], firsts, ends


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        _, anchors, owner, firsts, ends = _stretches(batch.column("text"))
        columns = [pa.array(anchors.view(np.int64)), batch.column("doc_id").take(pa.array(owner)), pa.array(ends - firsts)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "windows"])


def _anchor_filters(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of fixed size: anchors that more than one document has, and those with more than CROWD windows."""
    anchors = docs.select("doc_id", "text").mapInArrow(_anchors, "anchor long, doc_id long, windows long")
    anchors = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("windows").alias("windows"))
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))")
    shared, crowded = F.col("low") < F.col("high"), F.col("windows") > CROWD
    bits = anchors.where(shared | crowded).groupBy(F.shiftright(place, 6).alias("word"))
    bits = bits.agg(*[F.bit_or(F.when(x, bit).otherwise(F.lit(0))).alias(name) for x, name in ((shared, "shared"), (crowded, "crowded"))])
    # The driver gets a few hundred pieces of the filters, always of the same size in all.
    pieces = bits.groupBy(F.shiftright("word", PIECE_BITS).alias("piece")).applyInPandas(_piece, "piece long, shared binary, crowded binary")
    filters = np.zeros((2, 1 << (FILTER_BITS - 6 - PIECE_BITS), 1 << PIECE_BITS), dtype=np.uint64)
    for row in pieces.collect():
        for own, piece in zip(filters, row[1:]):
            own[row[0]] = np.frombuffer(piece, dtype=np.uint64)
    return filters[0].reshape(-1), filters[1].reshape(-1)


def _piece(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
    """A stretch of both filters as bytes, from the words of it that aren't 0."""
    found = np.zeros((2, 1 << PIECE_BITS), dtype=np.int64)
    found[:, words["word"].to_numpy(dtype=np.int64) % (1 << PIECE_BITS)] = words[["shared", "crowded"]].to_numpy(dtype=np.int64).T
    return pd.DataFrame({"piece": [key[0]], "shared": [found[0].tobytes()], "crowded": [found[1].tobytes()]})


def _marked(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    places = anchors >> np.uint64(64 - FILTER_BITS)
    return (bits[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def _candidates(filters, crowded: bool):
    """Stretches of text around shared anchors, either the crowded ones or the others."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, crowds = filters.value
        for batch in pieces(batches):
            words, anchors, owner, firsts, ends = _stretches(batch.column("text"))
            kept = _marked(shared, anchors) & (_marked(crowds, anchors) == crowded)
            anchors, owner, firsts, ends = anchors[kept], owner[kept], firsts[kept], ends[kept]
            data = words.data.tobytes()
            texts = [data[a:z] for a, z in zip(words.starts[firsts].tolist(), words.ends[ends + WINDOW - 2].tolist())]
            rows = batch.select(["doc_id", "text_code"]).take(pa.array(owner))
            start = pa.array((firsts - words.bounds[owner]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), *rows.columns, start, pa.array(texts, pa.binary())], ["anchor", "doc_id", "text_code", "start", "words"])

    return candidates


def _crowded_windows(filters):
    """Each window around a crowded anchor by a 128-bit digest of its words."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _candidates(filters, True)(batches):
            for first in range(0, len(batch), SLICE):
                own = batch.slice(first, SLICE)
                digests, counts = [], []
                for text in own.column("words").to_pylist():
                    words = text.split()
                    counts.append(len(words) - WINDOW + 1)
                    digests += [blake2b(b" ".join(words[k : k + WINDOW]), digest_size=16).digest() for k in range(counts[-1])]
                rows = own.select(["doc_id", "text_code", "start"]).take(pa.array(np.repeat(np.arange(len(own)), counts)))
                shift = np.arange(len(digests)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = pa.array((rows.column("start").to_numpy() + shift).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *rows.columns[:2], start], ["digest", "doc_id", "text_code", "start"])

    return windows


def _repeats_in_crowds(docs: DataFrame, filters) -> DataFrame:
    """Words to remove around crowded anchors; Spark finds the first document of each window before rows are dealt."""
    windows = docs.mapInArrow(_crowded_windows(filters), "digest binary, doc_id long, text_code long, start int")
    windows = stored(windows, "passage-windows")
    firsts = windows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = stored(firsts.select("digest", "first"), "passage-firsts")
    return windows.join(firsts, "digest").where("first < doc_id").select("doc_id", "text_code", "start", (F.col("start") + WINDOW).alias("end"))


def _portions(frames: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Stretches with a character for each word, some PORTION words at a time and never parting those of an anchor."""
    symbols: dict[bytes, str] = {}
    rows, size, anchor = [], 0, None
    for frame in frames:
        for own, doc_id, code, start, words in zip(frame["anchor"], frame["doc_id"], frame["text_code"], frame["start"], frame["words"]):
            if own != anchor and size > PORTION:
                yield rows
                symbols, rows, size = {}, [], 0
            anchor = own
            line = "".join([symbols.get(x) or symbols.setdefault(x, chr(FIRST_SYMBOL + len(symbols))) for x in words.split()])
            rows.append((line, doc_id, code, start))
            size += len(line)
    yield rows


def _located(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words to remove, from stretches in order of anchor and doc_id."""
    for rows in _portions(frames):
        firsts, recurring = {}, {}
        for line, doc_id, _, _ in rows:
            for k in range(len(line) - WINDOW + 1):
                window = line[k : k + WINDOW]
                first = firsts.setdefault(window, doc_id)
                if first < doc_id:
                    recurring[window] = first
        if not recurring:
            continue
        automaton = ahocorasick.Automaton()
        for window, first in recurring.items():
            automaton.add_word(window, first)
        automaton.make_automaton()
        found = []
        for line, doc_id, code, start in rows:
            begin = end = -1
            for last, first in automaton.iter(line):
                if first < doc_id:
                    if last - WINDOW + 1 > end:
                        if end > 0:
                            found.append((doc_id, code, start + begin, start + end))
                        begin = last - WINDOW + 1
                    end = last + 1
            if end > 0:
                found.append((doc_id, code, start + begin, start + end))
        yield pd.DataFrame(found, columns=["doc_id", "text_code", "start", "end"])


def _shortened(kept: list[str], marks: list[str]):
    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts, ends in zip(batch.column("text").cast(pa.binary()), *map(batch.column, marks)):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                gone = 0
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy(), -1)
                    stays = np.cumsum(depth[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    words = compress(words, stays.tolist())
                removed.append(gone)
                texts.append(b" ".join(words))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in kept], *columns], names=[*kept, "n_words", "n_removed", "kept_text"])

    return shortened


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows and columns of docs with n_words, n_removed and kept_text, the words that stay, joined by one space.

    A word goes if it lies in a window of 13 words that also starts in a document with a smaller doc_id; windows are
    those of the texts as given. Words are separated by ASCII white space and compared unchanged. Repeats within a
    document, rows without doc_id and texts of fewer than 13 words stay; rows that repeat a doc_id don't count as
    different documents. A null text has no words.
    """
    own = max(docs.columns, key=len)  # names that start with the longest one clash with none
    named = docs.withColumn(f"{own}_code", F.xxhash64("text"))
    known = named.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col(f"`{own}_code`").alias("text_code"), F.col("text").cast("string"))
    filters = docs.sparkSession.sparkContext.broadcast(_anchor_filters(known))
    stretches = known.mapInArrow(_candidates(filters, False), "anchor long, doc_id long, text_code long, start int, words binary")
    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    found = dealt.mapInPandas(_located, "doc_id long, text_code long, start int, end int")
    if filters.value[1].any():
        found = found.union(_repeats_in_crowds(known, filters))
    found = found.groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    marks = [f"{own}_starts", f"{own}_ends"]
    found = found.select("doc_id", "text_code", F.col("gone.start").alias(marks[0]), F.col("gone.end").alias(marks[1]))
    kept = [x for x in docs.columns if x not in ("n_words", "n_removed", "kept_text")]
    same = (named["doc_id"] == found["doc_id"]) & (named[f"`{own}_code`"] == found["text_code"])
    joined = named.join(found, same, "left").select(*[named[f"`{x}`"] for x in kept], *[found[f"`{x}`"] for x in marks])
    schema = docs.select(*[f"`{x}`" for x in kept]).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(_shortened(kept, marks), schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those that repeat earlier documents, and a checksum of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
