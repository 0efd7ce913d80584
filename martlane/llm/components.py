"""Connected components of a graph that is only ever held as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for all linked nodes.

    ``links`` has columns ``a`` and ``b``. Each round first hangs every larger
    neighbour of a node under the smallest one it knows of, then does the same
    among the smaller neighbours; the number of rounds follows the logarithm of
    the longest chain. Links are checkpointed in the shared folder each round.
    """
    shared_root(links.sparkSession)

    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = least(larger)
        edges = (
            larger.join(below, "a")
            .select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("x"))
            .select("x.a", F.col("x.least").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
