"""Near-duplicate vectors by spherical-cap filters (locality-sensitive filtering with random product codes).

A filter is a direction in space; it holds the vectors that lie within a cap around it. Close vectors share filters,
others hardly do. The directions are all sums of one code vector from each of two random codes, so a few hundred code
vectors give tens of thousands of filters, and the filters of a vector are decoded from two short lists of products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.sources.tables import read_table, stored

#: Chance that two vectors whose cosine is just at the limit share a filter, however many vectors there are.
RECALL = 0.97
#: Random pairs at the limit by which the caps are sized.
PAIRS = 1000
LEAST_CODE = 32
LEAST_DIMENSIONS = 8


def _front(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of values that no other pair exceeds in both."""
    order = np.argsort(-a)
    a, b = a[order], b[order]
    kept = b >= np.maximum.accumulate(b)
    return a[kept], b[kept]


def cap_height(rotation: np.ndarray, one: np.ndarray, two: np.ndarray, cosine: float, random: np.random.Generator) -> float:
    """The height of caps at which a share RECALL of random pairs at a cosine has a filter in common."""
    best = []
    for _ in range(PAIRS):
        x, away = random.normal(size=(2, len(rotation)))
        x /= np.linalg.norm(x)
        away -= (away @ x) * x
        y = cosine * x + math.sqrt(max(0.0, 1 - cosine**2)) * away / np.linalg.norm(away) if len(x) > 1 else x
        x, y = x @ rotation, y @ rotation
        first = _front(one @ x[: one.shape[1]], one @ y[: one.shape[1]])
        second = _front(two @ x[one.shape[1] :], two @ y[one.shape[1] :])
        best.append(np.minimum(*[np.add.outer(a, b) for a, b in zip(first, second)]).max())
    return float(np.quantile(best, 1 - RECALL, method="lower")) - 1e-9


@lru_cache(maxsize=8)
def product_code(dimensions: int, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """A random rotation, two codes of unit vectors for the halves of the rotated space, and the height of the caps."""
    random = np.random.default_rng(dimensions * 1_000_003 + size)
    wide = max(dimensions, LEAST_DIMENSIONS)
    rotation = np.linalg.qr(random.normal(size=(wide, wide)))[0][:dimensions]
    codes = []
    for width in (wide // 2, wide - wide // 2):
        code = random.normal(size=(size, width))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / math.sqrt(2))
    return rotation, codes[0], codes[1], cap_height(rotation, *codes, cosine, random)


def decoded_filters(vector: np.ndarray, size: int, cosine: float) -> np.ndarray:
    """All filters whose cap holds a vector; the second code is only looked through where the first leaves a chance."""
    rotation, one, two, height = product_code(len(vector), size, cosine)
    turned = vector @ rotation / np.linalg.norm(vector)
    first, second = one @ turned[: one.shape[1]], two @ turned[one.shape[1] :]
    hopeful = np.flatnonzero(first >= height - second.max())
    rows, columns = np.nonzero(first[hopeful, None] + second[None, :] >= height)
    return hopeful[rows] * size + columns


def _filtered(size: int, cosine: float):
    def filtered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [decoded_filters(np.asarray(x, dtype=np.float64), size, cosine) for x in frame["embedding"]]
            lengths = [len(x) for x in found]
            filters = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
            yield pd.DataFrame({"code": np.repeat(frame["code"].to_numpy(), lengths), "space": np.repeat(frame["space"].to_numpy(), lengths), "filter": filters})

    return filtered


def _close(cosine: float):
    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = zip(frame["vector_a"], frame["vector_b"])
            products = ((np.dot(a, b), np.dot(a, a), np.dot(b, b)) for a, b in pairs)
            kept = [ab / (math.sqrt(aa) * math.sqrt(bb)) >= cosine for ab, aa, bb in products]
            yield frame.loc[np.array(kept, dtype=bool), ["a", "b"]]

    return close


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Each row of (vec_id, embedding, label) with the number of vectors linked to it and its component.

    Vectors link if their labels are equal and not null and their cosine, in double precision, is at least `cosine`.
    Those that are null, empty or zero or hold a null or a value that isn't finite link with nothing. Equal vectors are
    compared as one and counted each. Every pair found is verified; a pair at the limit is missed with a chance of
    about 1 - RECALL, closer ones with less, whatever the number of vectors. `component_id` is the smallest vec_id that
    links reach, `kept` marks the vector that has it.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite, F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, values).alias("embedding"))
    space = F.xxhash64("label", F.size("embedding"))
    rows = rows.select("vec_id", "embedding", space.alias("space"), F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding", "label")).alias("code"))
    nodes = rows.where("code is not null").groupBy("code", "space").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(nodes, "vectors")

    most = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    size = max(LEAST_CODE, math.ceil(2 * math.sqrt(most)))
    filters = nodes.select("code", "space", "embedding").mapInPandas(_filtered(size, cosine), "code long, space long, filter long")
    one, other = filters.withColumnRenamed("code", "a"), filters.withColumnRenamed("code", "b")
    pairs = one.join(other, ["space", "filter"]).where("a < b").select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("code").alias(side), F.col("embedding").alias(f"vector_{side}")), side)
    links = stored(pairs.mapInPandas(_close(cosine), "a long, b long"), "vector-links")

    both = links.select(F.col("a").alias("code"), F.col("b").alias("other")).union(links.select("b", "a"))
    counts = both.join(nodes.select(F.col("code").alias("other"), "copies"), "other").groupBy("code").agg(F.sum("copies").alias("others"))
    groups = nodes.join(connected_components(links, "a", "b"), F.col("code") == F.col("node"), "left").withColumn("root", F.coalesce("root", "code"))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = groups.join(least, "root").join(counts, "code", "left")
    found = found.select("code", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    joined = rows.select("vec_id", "code").join(found, "code", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the vectors of the embeddings table."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
