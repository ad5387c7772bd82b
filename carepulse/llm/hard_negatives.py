"""Hard negatives by exact inner products, scored with the method of the Four Russians.

A candidate's whole-numbered components are cut into bit planes, and the bits of eight neighbouring components packed
into one byte. For each anchor, the sums of all 256 subsets of its own eight components are worked out once. A score is
then looked up and not multiplied: one sum per byte, shifted by the place of its plane.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.tables import stored, workspace

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Least and greatest score of a negative, as percentages of the positive's score.
LEAST, MOST = 30, 90
#: Anchors compared with all rows in one pass. Only these are held by every task.
ANCHORS_PER_PASS = 2048
#: Anchors whose tables are used together, few enough for a processor's cache.
_TOGETHER = 32
_ROWS_HELD = 500_000


@dataclass
class Anchors:
    """Anchors of one pass; `positive_scores` has a column for each positive, 0 beyond `positives`."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    positive_scores: np.ndarray | None = None
    positives: np.ndarray | None = None


def component_table(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of equal length; those that are shorter end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    table = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), dtype=np.int64)
    table[np.arange(table.shape[1])[None, :] < sizes[:, None]] = vectors.flatten().to_numpy()
    return table


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight components and row; the last plane holds the signs."""
    bits = max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(bits)])


def subset_sums(values: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums of all its subsets for every anchor."""
    sums = np.zeros((values.shape[1] // 8, 256, len(values)), dtype=values.dtype)
    for k in range(8):
        np.add(sums[:, : 1 << k], values.T[k::8][:, None, :], out=sums[:, 1 << k : 2 << k])
    return sums


def looked_up_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    for k in reversed(range(len(planes))):
        scores <<= 1
        for group in range(min(len(sums), planes.shape[1])):
            found = sums[group].take(planes[k, group], axis=0)
            if k == len(planes) - 1:
                scores -= found
            else:
                scores += found
    return scores


def _scored(table: np.ndarray, anchors: Anchors, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(anchor, scores of all rows) for the chosen anchors."""
    if not len(table):
        return
    planes = bit_planes(table)
    most = int(np.abs(anchors.values).sum(axis=1).max()) * (int(np.abs(table).max()) + 1)
    kind = np.int32 if most < 2**31 else np.int64
    for first in range(0, len(chosen), _TOGETHER):
        own = chosen[first : first + _TOGETHER]
        scores = looked_up_scores(planes, subset_sums(anchors.values[own].astype(kind))).T
        yield from zip(own, np.ascontiguousarray(scores, dtype=np.int64))


def _best(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    rows = rows.sort_values(["anchor", "place", "score", "vec_id"], ascending=[True, True, False, True], kind="stable")
    return rows[rows.groupby(["anchor", "place"]).cumcount() < most]


def _frame(anchor: int, place: int, ids: np.ndarray, scores: np.ndarray) -> tuple:
    return np.full(len(ids), anchor), np.full(len(ids), place), ids, scores


def _nearest(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, table: np.ndarray, most: int) -> Iterator[tuple]:
    """The best rows of each anchor's own label."""
    for label in np.intersect1d(anchors.labels, labels):
        own = labels == label
        names = ids[own]
        for k, scores in _scored(table[own], anchors, np.flatnonzero(anchors.labels == label)):
            order = np.argsort(-scores, kind="stable")[: most + 1 + np.count_nonzero(names == anchors.ids[k])]
            order = order[names[order] != anchors.ids[k]][:most]
            yield _frame(k, 0, names[order], scores[order])


def _between(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, table: np.ndarray, most: int) -> Iterator[tuple]:
    """For each positive of an anchor, the best rows of other labels within its limits."""
    for k, scores in _scored(table, anchors, np.flatnonzero(anchors.positives > 0)):
        limits = [(-(-LEAST * p // 100), MOST * p // 100) for p in anchors.positive_scores[k, : anchors.positives[k]].tolist()]
        low, high = min(x for x, _ in limits), max(x for _, x in limits)
        near = np.flatnonzero((scores >= low) & (scores <= high) & (labels != anchors.labels[k]))
        near = near[np.argsort(-scores[near], kind="stable")]
        falling = -scores[near]
        for place, (low, high) in enumerate(limits):
            first, last = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
            own = near[first : min(last, first + most)]
            yield _frame(k, place, ids[own], scores[own])


def _searched(candidates: DataFrame, anchors: Anchors, search, most: int) -> DataFrame:
    """(anchor_id, place, vec_id, score, rank) of the best rows that a search finds among all candidates."""
    shared = candidates.sparkSession.sparkContext.broadcast(anchors)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, held, size = shared.value, [], 0

        def best() -> pd.DataFrame:
            columns = [np.concatenate(x) for x in zip(*held)] if held else [np.zeros(0, dtype=np.int64)] * 4
            return _best(pd.DataFrame(dict(zip(["anchor", "place", "vec_id", "score"], columns))), most)

        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            order = np.argsort(ids, kind="stable")
            table = component_table(batch.column("components"))[order]
            for rows in search(anchors, ids[order], labels[order], table, most):
                held.append(rows)
                size += len(rows[0])
            if size > _ROWS_HELD:
                rows = best()
                held, size = [tuple(rows[x].to_numpy() for x in rows)], 0
        rows = best()
        names = anchors.ids[rows["anchor"].to_numpy(dtype=np.int64)]
        columns = [names, *[rows[x].to_numpy(dtype=np.int64) for x in ("place", "vec_id", "score")]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "place", "vec_id", "score"])

    rows = candidates.mapInArrow(found, "anchor_id long, place long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels that aren't too close to it.

    `vectors` has vec_id, embedding and label; `anchors` has the vec_id of the rows to mine for. A score is the inner
    product of the components times 256, rounded down. An anchor's positives are its 5 best other rows of the same
    label; a negative scores 30 to 90 % of the positive. Higher scores come first, then smaller ids.

    Rows with a null id, label or vector or with a component that is null or not finite take no part. A shorter vector
    counts as if it ended in zeros. Repeated rows count each, but are mined for once; of different rows with an
    anchor's id the one with the smallest label and components is the anchor. Scores must fit in a long.

    Anchors are compared with all rows in passes over a bounded number of anchors, whose tables each task builds.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = stored(known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("components")), "components")

    chosen = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    chosen = chosen.groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row")).select("vec_id", "row.*")
    chosen = stored(chosen, "anchors")
    passes = math.ceil(chosen.count() / ANCHORS_PER_PASS)

    path = f"{workspace(spark).rstrip('/')}/hard-negatives-{uuid.uuid4().hex}"
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long, positive_rank int"
    spark.createDataFrame([], columns).write.parquet(path)
    for k in range(passes):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k).toArrow().combine_chunks()
        if not len(own):
            continue
        block = Anchors(*[own[x].combine_chunks().to_numpy() for x in ("vec_id", "label")], component_table(own["components"].combine_chunks()))
        positives = stored(_searched(rows, block, _nearest, POSITIVES), "positives")
        found = positives.toPandas()
        places = pd.Series(np.arange(len(block.ids)), index=block.ids)[found["anchor_id"]].to_numpy()
        block.positive_scores = np.zeros((len(block.ids), POSITIVES), dtype=np.int64)
        block.positive_scores[places, found["rank"] - 1] = found["score"]
        block.positives = np.bincount(places, minlength=len(block.ids))
        negatives = _searched(rows, block, _between, NEGATIVES)
        own = positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        pairs = negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(own, ["anchor_id", "place"])
        pairs = pairs.withColumn("positive_rank", (F.col("place") + 1).cast("int"))
        pairs.select(*[x.split()[0] for x in columns.split(", ")]).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)
