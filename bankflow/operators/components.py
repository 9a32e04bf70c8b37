"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.session import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Every neighbour ``v`` of ``u`` together with ``m``, the least of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns u, v): node, component (its least node).

    Two steps alternate until nothing changes: every node hangs its larger
    neighbours under the least node it knows, then its smaller neighbours and itself.
    Each step keeps at most one edge per old edge, and a component turns into a star
    around its least node after a few rounds.  No task needs a whole component.
    """
    edges = stored(spark, links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _hang(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m")).filter("u <> v").distinct()
        edges = stored(spark, small, "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
