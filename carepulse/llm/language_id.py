"""Language of whole texts by a small convolutional network over bytes, trained in numpy on labelled documents.

Filters of several widths slide over windows of a fixed number of bytes; the strongest response of each filter in a
window goes to a softmax over the languages. A text's scores are the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.words import pieces, text_bytes
from carepulse.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: The training sample: documents per language, and characters taken from each at a place that its key decides.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 2048
STEPS = 500
UNDETERMINED = "und"


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of WINDOW, the last of a text filled up with spaces, and the text of each row."""
    counts = -(-np.diff(bounds) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    rows = np.full((len(owner), WINDOW), 0x20, dtype=np.uint8)
    flat, places = rows.reshape(-1), (np.cumsum(counts) - counts) * WINDOW
    for place, first, end in zip(places.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        flat[place : place + end - first] = data[first:end]
    return rows, owner


class ByteNetwork:
    """weights[j, byte, filter] is what a byte j places into a filter adds; narrow filters leave the last places at 0."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        reach = np.repeat(WIDTHS, FILTERS)
        self.used = (np.arange(max(WIDTHS))[:, None] < reach).astype(np.float32)[:, None, :]
        self.weights = random.normal(0, 0.3, (max(WIDTHS), 256, len(reach))).astype(np.float32) * self.used
        self.output = random.normal(0, 0.1, (len(reach) + 1, len(languages))).astype(np.float32)

    def train(self, rows: np.ndarray, labels: np.ndarray, batch: int = 64, rate: float = 0.01, seed: int = 11) -> None:
        """Adam on the cross-entropy of single windows."""
        random = np.random.default_rng(seed)
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (self.weights, self.output)]
        filters = np.arange(self.weights.shape[2])
        for step in range(1, STEPS + 1):
            chosen = random.integers(0, len(rows), batch)
            data, places = rows[chosen], WINDOW - len(self.weights) + 1
            sums = sum(self.weights[j][data[:, j : j + places]] for j in range(len(self.weights)))
            best = sums.argmax(axis=1)
            pooled = np.tanh(np.take_along_axis(sums, best[:, None, :], axis=1)[:, 0])
            features = np.hstack([pooled, np.ones((batch, 1), np.float32)])
            error = _softmax(features @ self.output)
            error[np.arange(batch), labels[chosen]] -= 1
            error /= batch
            back = (error @ self.output[:-1].T) * (1 - pooled**2)
            slope = np.zeros_like(self.weights)
            for j in range(len(slope)):
                np.add.at(slope[j], (data[np.arange(batch)[:, None], best + j], filters[None, :]), back)
            for value, grad, (mean, square) in zip((self.weights, self.output), (slope * self.used, features.T @ error), moments):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of bytes adds to all filters, as the first two places and as the next two."""
        pairs = [self.weights[j][:, None, :] + self.weights[j + 1][None, :, :] for j in (0, 2)]
        return pairs[0].reshape(1 << 16, -1), pairs[1].reshape(1 << 16, -1)

    def scores(self, rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities of the languages for each window."""
        found = np.empty((len(rows), self.weights.shape[2]), dtype=np.float32)
        for first in range(0, len(rows), 64):
            own = rows[first : first + 64].astype(np.int32)
            pairs = own[:, :-1] * 256 + own[:, 1:]
            sums = tables[0].take(pairs[:, :-2], axis=0)
            sums += tables[1].take(pairs[:, 2:], axis=0)
            found[first : first + 64] = sums.max(axis=1)
        return _softmax(np.tanh(found) @ self.output[:-1] + self.output[-1])


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame) -> ByteNetwork | None:
    """Fit a network on a bounded sample of (doc_id, text, lang); None if no row has a text and a language."""
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = {x["lang"]: x["count"] for x in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    # The share of a language's documents that gives SAMPLE_DOCUMENTS of them, however many it has.
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, ((1 << 63) - 1) * SAMPLE_DOCUMENTS // max(counts[k], SAMPLE_DOCUMENTS))])
    place = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS)).cast("int")
    chosen = labelled.where(order <= share[F.col("lang")]).select("lang", F.col("text").substr(place, F.lit(SAMPLE_CHARACTERS)).alias("text"), order.alias("order"))
    sample = chosen.orderBy("order", "text").limit(2 * SAMPLE_DOCUMENTS * len(languages)).toPandas()
    rows, owner = windows_of(*text_bytes(pa.array(sample["text"], pa.string())))
    labels = np.array([languages.index(x) for x in sample["lang"]])[owner]
    random = np.random.default_rng(5)
    even = np.concatenate([random.choice(np.flatnonzero(labels == k), 4 * SAMPLE_DOCUMENTS) for k in np.unique(labels)])
    network = ByteNetwork(languages)
    network.train(rows[even], labels[even])
    return network


def predicted_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """All rows and columns of docs with lang_pred and score, the mean probability of that language over the text.

    A text that is null or has no letter is `und` with a score of 0, as is every text if there is no network.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = [x for x in docs.columns if x not in ("lang_pred", "score")]
    flag = f"{max(docs.columns, key=len)}_letters"  # longer than any other name, so it clashes with none
    schema = docs.select(*[f"`{x}`" for x in kept]).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        tables = network.tables()
        for batch in pieces(batches):
            rows, owner = windows_of(*text_bytes(batch.column("text")))
            scores = network.scores(rows, tables)
            total = np.zeros((len(batch), len(network.languages)))
            for k in range(total.shape[1]):
                total[:, k] = np.bincount(owner, weights=scores[:, k], minlength=len(batch))
            total /= np.maximum(1, np.bincount(owner, minlength=len(batch)))[:, None]
            sure = np.asarray(batch.column(flag).to_numpy(zero_copy_only=False), dtype=bool)
            names = np.where(sure, np.array(network.languages, dtype=object)[total.argmax(axis=1)], UNDETERMINED)
            score = pa.array(np.where(sure, np.clip(total.max(axis=1), 0, 1), 0.0))
            yield pa.RecordBatch.from_arrays([*[batch.column(x) for x in kept], pa.array(names, pa.string()), score], names=[*kept, "lang_pred", "score"])

    return docs.select(*[f"`{x}`" for x in kept], letters.alias(flag)).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = train_network(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predicted_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")
