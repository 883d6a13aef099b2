"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them. In each link, ``b`` is the smaller node."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b`` of one ordered type. Two steps
    alternate until nothing changes, about as often as the logarithm of the
    longest path. Each round is checkpointed, and the links of a node are only
    aggregated and joined, never gathered.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    while now != before:
        edges = checkpointed(_small_star(_large_star(edges)))
        before, now = now, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
