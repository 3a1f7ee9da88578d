"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstack.session import cut_lineage


def _rank(node: str) -> Column:
    """An order that has nothing to do with the ids, so that chains of links break up quickly."""
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node that links (``a``, ``b``) lead to.

    In each round every node joins its lowest-ranked neighbour, and links inside the groups that arise
    disappear. A group around one common node is gone after the first round, so its node is never a hot
    key in the next. The number of rounds grows with the logarithm of the longest chain.
    """
    links, rounds = cut_lineage(links.select("a", "b").where("a != b").distinct()), []
    while not rounds or links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.least(F.min(_rank("b")), F.first(_rank("a")))["node"]
        joined = cut_lineage(both.groupBy("a").agg(lowest.alias("root")).withColumnRenamed("a", "node"))
        rounds.append(joined)
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = cut_lineage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = rounds.pop()
    for joined in reversed(rounds):
        above = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = joined.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    found = cut_lineage(found)
    smallest = found.groupBy("root").agg(F.min("node").alias("component_id"))
    return found.join(smallest, "root").select("node", "component_id")
