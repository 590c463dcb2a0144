"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node around it, then itself and its smaller neighbours likewise. The number
    of edges never grows and the rounds follow the logarithm of the longest path. Both steps
    are a grouped minimum and a join, so a node with very many neighbours is pre-aggregated
    and its join can be split. Loops and repeated edges are fine; nulls are ignored. Returns
    node, component.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "edges")
    before = None
    while True:
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct())
        pairs = stored(small, "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
