"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_fraction(*cols: Column | str) -> Column:
    """A stable pseudo-random number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def running_total(
    df: DataFrame, group: str, place: str, ties: Sequence[str], value: str, out: str, blocks: int = 1024
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``place``, a number in [0, 1), then by ``ties``.  A window
    over a whole group would put a large group into one task.  So each group is
    cut into ``blocks`` ranges of ``place``: a row's total is the sum of the earlier
    blocks plus the running sum inside its own.  ``df`` is read twice, so store it
    first if it is costly.  The group must not be null; null values count as 0.
    """
    block = F.floor(F.col(place) * blocks).cast("int")
    cut = df.withColumn("__block", block).withColumn("__value", F.coalesce(F.col(value), F.lit(0)))
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(group, "__block").agg(F.sum("__value").alias("__sum"))
        .select(group, "__block", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy(group, "__block").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(offsets, [group, "__block"])
        .withColumn(out, F.col("__offset") + F.coalesce(F.sum("__value").over(inside), F.lit(0)))
        .drop("__block", "__value", "__offset")
    )
