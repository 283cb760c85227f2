"""Connected components of a graph of links, however many and however uneven.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond") link every node to the smallest node known to it, until the graph is a set of stars
around the smallest node of each component.  Every step is an aggregation and a join; links
stay in saved tables and never come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livegate.llm.common import saved


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows ``node, near`` with the smallest ``near`` of each node, itself included, as ``least``."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least.withColumn("least", F.least("least", "node")), "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))


def _small_star(links: DataFrame) -> DataFrame:
    star = _to_smallest(links)
    moved = star.where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionByName(star.select("node", F.col("least").alias("near")))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id that has a link.

    Links have no direction; repeated links, links to itself and null ends change nothing.
    A component's smallest id has no row of its own.
    """
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where("node > near")
    links = saved(links.distinct(), "components")
    before = None
    while True:
        state = links.select(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("node").alias("id"), F.col("near").alias("component"))
        before = state
        links = saved(_small_star(_large_star(links).distinct()).distinct(), "components")
