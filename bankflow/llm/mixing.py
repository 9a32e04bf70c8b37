"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.running import hash_fraction, running_total
from bankflow.session import stored


def source_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets add up to ``share`` of all sizes and follow the weights.  No target
    exceeds ``repeats`` times its source's size; what is cut off there goes to the
    other sources by weight.  That is the level L for which the sum of
    min(repeats * size, L * weight) reaches the total.  With sources in order of
    repeats * size / weight, the capped ones come first.  The table has one row per
    source, so single-task windows over it are small.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    ranked = sources.withColumn("__cap", cap).withColumn("__ratio", F.col("__cap") / F.col("weight"))
    earlier = Window.orderBy("__ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("__ratio", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("__cap").over(earlier), F.lit(0.0))
    levelled = ranked.withColumn("__level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level"))).over(whole)
    return (
        levelled.withColumn("target", F.least("__cap", F.coalesce(level * F.col("weight"), F.col("__cap"))))
        .drop("__cap", "__ratio", "__level")
    )


def cycling_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """One row per source with its size and the weights 1, 2, .. ``cycle``, repeating in source order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def mix(spark: SparkSession, docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has doc_id, source and size; ``weights`` has source, source_size and
    weight.  Each source queues its documents in a shuffled order that depends on
    doc_id alone, up to ``repeats`` times over.  A copy's finish time is the source's
    words up to its end divided by the source's target.  All copies are put in
    order of finish time and cut where their words reach the sum of targets, so
    every source ends close to its target.

    Returns doc_id, size, source_size, target and copies.  Documents of size 0 and
    those of a source without a positive weight get no copy; a null source is a source.
    """
    docs = stored(spark, docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = source_targets(weights.filter("weight > 0"), share, repeats).select(
        F.col("source").alias("__source"), "source_size", "target",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("__queue"),
    )
    targets = stored(spark, targets, "mix-targets")
    budget = float(targets.agg(F.sum("target")).first()[0] or 0)
    queued = docs.join(targets, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source", "source")
    queued = queued.fillna(0, ["__queue", "target"]).withColumn("__place", hash_fraction("doc_id"))
    queued = running_total(queued, "__queue", "__place", ["doc_id"], "size", "__before")
    copies = queued.withColumn("__round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    words = F.col("__round") * F.col("source_size") + F.col("__before") + F.col("size")
    finish = F.when(F.col("size") > 0, F.try_divide(words.cast("double"), F.col("target")))
    # Documents that can't be taken stay out of the queue: they would all finish at the same time.
    copies = stored(spark, copies.withColumn("__finish", finish), "mix-queue")
    # A finish time t is placed at t / (1 + t), which keeps the order and stays below 1.
    waiting = copies.filter("__finish is not null").withColumn("__finish", F.col("__finish") / (1 + F.col("__finish"))).withColumn("__all", F.lit(0))
    lined = running_total(waiting, "__all", "__finish", ["__queue", "doc_id", "__round"], "size", "__so_far")
    taken = F.col("__so_far") + F.col("size") <= F.lit(budget + 1e-6)
    row = ["doc_id", "size", "source_size", "target"]
    left_out = copies.filter("__finish is null and __round = 0").select(*row, F.lit(0).cast("long").alias("copies"))
    return lined.groupBy(*row).agg(F.count_if(taken).cast("long").alias("copies")).unionByName(left_out)
