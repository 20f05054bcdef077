"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until the links stop changing: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller neighbours
    are. Both are a combinable minimum and a join, so a hub with any number of links
    is spread over tasks; each round is written to shared storage.
    """

    def to_smallest(edges: DataFrame, name: str) -> DataFrame:
        """``edges`` (node, other): link node and others to the smallest of them, once each."""
        least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        joined = edges.join(least, "node")
        moved = joined.where("other <> least").select(F.col("other").alias("big"), F.col("least").alias("small"))
        return saved(moved.where("big > small").unionByName(least.where("node > least").selectExpr("node AS big", "least AS small")).distinct(), name)

    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.selectExpr("big AS node", "small AS root").unionByName(
                edges.selectExpr("small AS node", "small AS root").distinct()
            )
        before = state
        both_ways = edges.selectExpr("big AS node", "small AS other").unionByName(edges.selectExpr("small AS node", "big AS other"))
        least = both_ways.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = edges.selectExpr("small AS node", "big AS other").join(least, "node").selectExpr("other AS node", "least AS other")
        edges = to_smallest(larger.distinct(), "component_links")
