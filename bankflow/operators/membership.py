"""Matching a wide table with a few keys without sending all of its rows between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits that mark the keys.  They bound what is broadcast, however many keys there are.
WORDS = 1 << 18


def marked(df: DataFrame, keys: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """Add ``likely``: false only if the row's ``key`` is not in ``keys``.

    Every key sets one bit, chosen by hash, and rows look at theirs where they are read.
    A bit may be shared, so some other rows are likely too; the more keys, the more of them.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(64 * words))
    word, bit = F.shiftrightunsigned("__slot", 6), "cast(__slot & 63 as int)"
    bits = keys.select(slot.alias("__slot")).groupBy(word.alias("__word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("__bits"))
    found = df.withColumn("__slot", slot).join(F.broadcast(bits), word == F.col("__word"), "left")
    return found.withColumn("likely", F.expr(f"coalesce(bit_get(__bits, {bit}) = 1, false)")).drop("__slot", "__word", "__bits")


def likely_among(df: DataFrame, keys: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``keys``, and perhaps a few others."""
    return marked(df, keys, key, words).filter("likely").drop("likely")


def not_among(df: DataFrame, keys: DataFrame, key: str, words: int = WORDS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``keys``, exactly; only the likely ones are looked up."""
    rows = marked(df, keys, key, words)
    return rows.filter("NOT likely").union(rows.filter("likely").join(keys, key, "left_anti").select(rows.columns)).drop("likely")
