"""Connected components of a graph of links, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.sources.tables import materialise


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; the component is its smallest node.

    Alternates two steps until nothing changes. The first points every node's larger
    neighbours at the smallest node it sees, the second does so for its smaller ones.
    Both keep the components as they are, never add links, and shrink any tree to a
    star in about ``log n`` turns. Node minima are partial aggregates, and the joins
    carry narrow rows, whose skew adaptive execution splits, so a node with a third of
    all links is not one task. Each turn is stored, so a lost executor costs one turn.

    Links that are null on either side are ignored; a link from a node to itself gives
    the node a component of its own. No links give no rows.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u is not null and v is not null")
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    stars = materialise(_ordered(pairs).distinct())
    before = None
    while True:
        large = _point_at_least(stars.select("u", "v").union(stars.select("v", "u")), larger_only=True)
        stars = materialise(_point_at_least(_ordered(large), larger_only=False))
        # a star forest is a fixed point: its links as a set, summed up by two independent hashes
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before:
            break
        before = state
    return nodes.join(stars.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    """Links as (larger node, smaller node)."""
    return pairs.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _point_at_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each link (u, v) by one from v to the smallest of u and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("c"), F.least("u", "m").alias("m"))
    joined = pairs.join(least, pairs.u == least.c)
    if larger_only:
        return joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    moved = joined.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select(F.col("c").alias("u"), F.col("m").alias("v"))).distinct()
