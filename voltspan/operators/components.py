"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest ``node`` that each node of ``edges`` (``a``, ``b``, both long) can reach, as ``root``.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are tied to its smallest neighbour. Each round is written to shared
    storage. Minima are combined before the shuffle, and joins with a hub's neighbours
    can be split, so a hub needs no task that holds all of them. Nodes without an edge to
    another node are not returned.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = materialize(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components"
    )
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        pairs = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, now = now, state(pairs)
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
