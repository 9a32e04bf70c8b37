"""Ranking operators: top-N per key and dense 1..N numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from bankflow.session import checkpoint_root


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per key by ``order``.

    Written as ``row_number() <= n`` with no other window function over the same
    window, so Catalyst plans a WindowGroupLimit: each map task keeps at most n
    rows per key before the shuffle, which bounds what a hot key sends to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def dense_keys(spark: SparkSession, df: DataFrame, key: str, sk: str = "sk", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 1..N in ascending byte order, with no gaps.

    A global ``row_number()`` would pull the whole table into one task.  Instead
    the keys are range-partitioned and sorted within partitions, the result is
    checkpointed to the shared checkpoint folder (range bounds are sampled, so
    every later read must see the same partitions), each partition's count is
    taken, and a row's key is its partition's offset plus its position inside the
    partition.  Only one count per partition reaches the driver.
    """
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    keys = df.select(key).distinct()
    ranged = (
        keys.repartitionByRange(n, F.col(key).asc())
        .sortWithinPartitions(F.col(key).asc())
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    # ``offsets`` has one row per partition, a bound fixed by ``partitions``.
    out = ranged.join(F.broadcast(offsets), "__part")
    return out.select(key, (F.col("__offset") + F.col("__pos") - F.col("__first") + 1).cast("int").alias(sk))


def repeat_rows(df: DataFrame, count: str, chunk: int = 4096) -> DataFrame:
    """Each row repeated ``count`` times (rows with a count below 1 are dropped).

    Rows are generated in blocks of at most ``chunk``, so no per-row array grows
    with the count, however many copies one row stands for.
    """
    c = F.col(count).cast("long")
    df = df.filter(c > 0)
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / F.lit(chunk)).cast("long"))
    df = df.withColumn("__blk", F.explode(blocks))
    within = F.least(F.lit(chunk).cast("long"), c - F.col("__blk") * F.lit(chunk))
    df = df.withColumn("__rep", F.explode(F.sequence(F.lit(1).cast("long"), within)))
    return df.drop("__blk", "__rep")
