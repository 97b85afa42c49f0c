"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import checkpoint


def root(parent, i: int) -> int:
    """Follow ``parent`` from ``i`` to the end, shortening the way for later."""
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return int(i)


def _distinct_links(df: DataFrame) -> DataFrame:
    return df.where("hi <> lo").distinct()


def _to_nearest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest node next to it.

    With ``both_ways`` the larger neighbours are moved, otherwise the
    smaller ones and the node itself.  The minimum is an aggregate that is
    reduced before the shuffle, so a node with very many links is no burden.
    """
    around = links
    if both_ways:
        around = links.union(links.select("lo", "hi"))
    least = around.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("near"))
    if both_ways:
        least = least.select("node", F.least("node", "near").alias("near"))
        moved = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).join(least, "node")
        return _distinct_links(moved.select(F.col("other").alias("hi"), F.col("near").alias("lo")))
    moved = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).join(least, "node")
    return _distinct_links(
        moved.select(F.explode(F.array("node", "other")).alias("hi"), F.col("near").alias("lo")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids, in any order and with repeats.
    Returns ``node`` and ``component`` for every node with a link to another.
    Alternates between moving larger and smaller neighbours to the smallest
    node nearby until every component is a star around its smallest node,
    which takes a number of rounds that grows with the logarithm of the size.
    """
    a, b = links.columns
    links = _distinct_links(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")))
    links, seen = checkpoint(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = checkpoint(_to_nearest(_to_nearest(links, both_ways=True), both_ways=False))
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(links.select("lo", "lo").distinct()))
