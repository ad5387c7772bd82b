"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import stored

#: Links in a file of a round, if each core has one.
LINKS_PER_FILE = 1_000_000


def _distinct_links(df: DataFrame, node: str, other: str) -> DataFrame:
    return df.select(F.col(node).alias("node"), F.col(other).alias("root")).where("node > root").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.select("node", F.col("root").alias("near")).union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return _distinct_links(both.where("near > node").join(least, "node"), "near", "least")


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select(F.col("root").alias("near"), "least")
    return _distinct_links(moved.union(least.select("node", "least")), "near", "least")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node, as (node, root), root being the smallest node that links lead to.

    Nodes that are the root of their component, alone or not, have no row. Nulls link nothing. Each round joins
    nodes to the smallest neighbour known so far (the alternating large-star and small-star steps of Kiveris and
    others, 2014), which needs a number of rounds about logarithmic in the longest path; the links of each round are
    written to the shared folder, in as few files as their number allows, and only their count and checksum reach the
    driver.
    """
    cores = links.sparkSession.sparkContext.defaultParallelism
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(f"{a} <> {b}").distinct()
    links = stored(links, "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            return links
        before = now
        files = max(cores, now[0] // LINKS_PER_FILE)
        links = stored(_small_star(_large_star(links)).coalesce(files), "links")
