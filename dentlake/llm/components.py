"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dentlake.session import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that a link joins to another one; the
    component is its smallest node.

    Links are replaced, round by round, by links to the smallest neighbour:
    first each node's greater neighbours are linked to its smallest one, then
    its smaller ones.  The links never grow in number, and after a few rounds
    (about the logarithm of the longest chain) they are stars.  Each round is
    written to the checkpoint folder.
    """
    edges = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select("to", F.col("to").alias("component")).distinct()
            )
        before = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        linked = both.join(least, "node").where("to > node")
        edges = linked.select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        linked = edges.join(least, "node")
        edges = checkpointed(
            linked.select(F.col("to").alias("node"), F.col("least").alias("to"))
            .where("node != to")
            .union(least.select("node", "least"))
            .distinct()
        )
