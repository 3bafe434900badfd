"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxcast.llm.tables import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours point to the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point to the smallest of them; a is above b in each link."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    below = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b) that isn't its component's smallest.

    Large-star and small-star alternate until the links no longer change; each then joins a node
    to the smallest node that it can reach. Nulls and links of a node to itself are ignored.
    """
    current = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = _fingerprint(current)
    while before[0]:
        current = saved(_small_star(_large_star(current)), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
