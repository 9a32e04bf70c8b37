"""Weighted rendezvous hashing of records to shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow.llm.running import hash_fraction, running_total


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that wins the record with this key.

    Every shard draws an exponential waiting time from the key, its own number
    and its weight; the shortest wins.  A shard therefore gets records in
    proportion to its weight, and a change of one shard's weight, or a further
    shard, moves records only to or from that shard.  Records with a null key
    share one shard.  Shards of weight 0 get nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    waits = [
        F.struct((-F.log(hash_fraction(key, F.lit(s)) + F.lit(2.0**-54)) / F.lit(float(w))).alias("wait"), F.lit(s).alias("shard"))
        for s, w in enumerate(weights)
        if w > 0
    ]
    return F.array_min(F.array(*waits))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each record's shard and its slot, a gapless number from 0 within the shard.

    Slots follow a hash of the key, so neighbours in a shard come from all over
    the input.  No task holds a whole shard.  ``df`` is read twice: pass narrow,
    stored rows.  An empty table stays empty.
    """
    placed = df.withColumn(shard, rendezvous_shard(key, weights)).withColumn("__place", hash_fraction(key)).withColumn("__one", F.lit(1))
    return running_total(placed, shard, "__place", [key], "__one", slot).drop("__place", "__one")


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str, files_per_shard: int = 16) -> None:
    """Write ``df`` as one Parquet folder per shard, ``shard=0`` and so on.

    Each shard is written by up to ``files_per_shard`` tasks.
    """
    piece = F.floor(hash_fraction(key, F.lit("file")) * files_per_shard)
    (
        df.withColumn("shard", rendezvous_shard(key, weights))
        .repartition(len(weights) * files_per_shard, F.col("shard"), piece)
        .write.partitionBy("shard").parquet(path)
    )
