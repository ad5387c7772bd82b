"""Quality of texts by how much of them repeats: characters inside duplicated n-grams of several lengths and in repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import find_words, mixed, ngram_codes, word_codes
from carepulse.sources.tables import read_table

#: Largest share of a text's characters that may lie in duplicated n-grams, by words in the n-gram.
MOST_REPEATED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
MOST_IN_LINES = 0.25
LEAST_WORDS = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray, owner: np.ndarray, n: int, first_too: bool = True) -> np.ndarray:
    """Which words lie in an n-gram that its text has more than once; without `first_too` its first place is spared."""
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    grams = ngram_codes(codes, n)
    places = np.flatnonzero(owner[: len(grams)] == owner[n - 1 :]) if len(grams) else np.zeros(0, dtype=np.int64)
    own = mixed(grams[places] + owner[places].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again = np.zeros(len(own), dtype=bool)
    again[order[1:]] = same
    if first_too:
        again[order[:-1]] |= same
    np.add.at(covered, places[again], 1)
    np.add.at(covered, places[again] + n, -1)
    return np.cumsum(covered[:-1]) > 0


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    seen, lines, characters = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            lines += 1
            characters += sum(len(x.decode()) for x in line.split())
        elif not line.isspace() and line:
            seen.add(line)
    return lines, characters


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        words = find_words(texts)
        codes = word_codes(words)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        lengths = characters[words.ends] - characters[words.starts]

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, weights=values, minlength=len(texts)).astype(np.int64)

        lines = np.array([_repeated_lines(x.as_py() or b"") for x in texts.cast(pa.binary())], dtype=np.int64).reshape(-1, 2)
        symbols = np.add.reduceat(SYMBOLS[words.data].astype(np.int64), words.starts) if len(codes) else np.zeros(0)
        found = {
            "n_words": np.diff(words.bounds),
            "word_chars": total(lengths),
            "n_symbols": total(symbols),
            "n_dup_lines": lines[:, 0],
            "n_repeat_words": total(repeated_words(codes, owner, 3)),
        }
        most = np.maximum(found["word_chars"], 1)
        shares = [total(lengths * repeated_words(codes, owner, n, first_too=False)) / most for n in MOST_REPEATED]
        columns = [pa.array(found[x].astype(np.int64)) for x in COUNTS]
        shares = pa.array(list(np.array(shares).T), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, shares, pa.array(lines[:, 1] / most)], ["doc_id", *COUNTS, "repeated", "in_lines"])


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each row of (doc_id, text) with its counts, the shares that repeat and whether to keep it.

    `base_failed` marks texts of fewer than 50 words and those with over half of their words in three-word sequences
    that occur twice or more. `kept` also needs the share of characters in later copies of longer n-grams
    (`repeated`, by length) and of repeated lines (`in_lines`) to be within the limits. A null text has no words.
    """
    kinds = ", ".join(["doc_id long", *[f"{x} long" for x in COUNTS], "repeated array<double>", "in_lines double"])
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measured, kinds)
    failed = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > 50 * n_words"
    limits = " and ".join(f"repeated[{k}] <= {most}" for k, most in enumerate(MOST_REPEATED.values()))
    return found.selectExpr("doc_id", *COUNTS, f"{failed} base_failed", f"not ({failed}) and {limits} and in_lines <= {MOST_IN_LINES} kept", "repeated", "in_lines")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition in every document of the documents table."""
    return repetition_report(read_table(spark, folder, "documents"))
