"""Documents with the same text, found through a perfect hash over the texts seen earlier.

The history of a corpus is kept as an index of its distinct texts.  A minimal perfect hash
gives each of n SHA-256 digests its own slot from 0 to n - 1, without storing any key in
the hash itself.  A slot holds the whole digest, the document that stays and the number of
copies.  New documents are looked up there.  A digest that the index never saw also hashes
to some slot, so all 32 bytes are compared before a document counts as a copy.

Digests are spread evenly over buckets, however many copies a text has: copies are counted
before they are sent on.  No task needs more than one bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.arrow_text import mix64
from bankflow.session import stored

#: Digests in a bucket, on average.
BUCKET_KEYS = 128

GROUP = "digest binary, keep_id long, copies long"
INDEX = "bucket long, level_sizes array<int>, bits binary, digests binary, keep_ids array<long>, copies array<long>"


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A pseudo-random place below ``size`` for each digest, another one at each level."""
    mixed = np.full(len(keys), level + 1, np.uint64)
    for word in range(4):
        mixed = mix64(mixed + keys[:, word])
    return (mixed % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct digests (rows of four 64-bit words).

    Each level has twice as many places as keys left.  A key that is alone at its place
    stays there; the others go on to the next level.  A key's slot is the number of taken
    places before its own.  Returns the levels' sizes, the taken places and the key of each slot.
    """
    sizes, taken, order = [], [np.zeros(0, bool)], [np.zeros(0, np.int64)]
    left = np.arange(len(keys))
    while len(left):
        size = 2 * len(left)
        places = _places(keys[left], len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        settled = alone[places]
        order.append(left[settled][np.argsort(places[settled])])
        sizes.append(size)
        taken.append(alone)
        left = left[~settled]
    return sizes, np.concatenate(taken), np.concatenate(order)


def slots_of(keys: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot that each digest would have, or -1 where it can't be in the hash."""
    slots, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
    rank = np.cumsum(taken) - 1
    for level, size in enumerate(sizes):
        places = start + _places(keys[left], level, size)
        hit = taken[places]
        slots[left[hit]] = rank[places[hit]]
        left, start = left[~hit], start + size
    return slots


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _index_bucket(groups: pa.Table) -> pa.Table:
    keys = _words(groups["digest"])
    sizes, taken, order = perfect_hash(keys)
    row = {
        "bucket": groups["bucket"][0].as_py(), "level_sizes": sizes, "bits": np.packbits(taken).tobytes(), "digests": keys[order].tobytes(),
        "keep_ids": groups["keep_id"].take(order).to_pylist(), "copies": groups["copies"].take(order).to_pylist(),
    }
    types = [pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(row.items(), types)})


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index of distinct digests, one row per bucket; it can be stored for later deliveries.

    ``groups`` has one row per digest: digest, keep_id, copies.
    """
    return groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(_index_bucket, INDEX)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("long")


def _merge_bucket(index: pa.Table, new: pa.Table) -> pa.Table:
    """The bucket's texts after the new documents: slots take up their copies, other digests form groups of their own."""
    keys = _words(new["digest"])
    keep, copies = (new[c].to_pylist() for c in ("keep_id", "copies"))
    if not len(index):
        return new.select(["digest", "keep_id", "copies"])
    row = {c: index[c][0].as_py() for c in index.column_names}
    taken = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["level_sizes"])).astype(bool)
    held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
    slots = slots_of(keys, row["level_sizes"], taken)
    known = (slots >= 0) & (held[slots] == keys).all(axis=1)
    ids, counts = row["keep_ids"], row["copies"]
    for i in np.flatnonzero(known).tolist():
        slot = slots[i]
        ids[slot] = max((x for x in (ids[slot], keep[i]) if x is not None), default=None)
        counts[slot] += copies[i]
    others = np.flatnonzero(~known).tolist()
    digests = [held[i].tobytes() for i in range(len(held))] + [keys[i].tobytes() for i in others]
    return pa.table({
        "digest": pa.array(digests, pa.binary()), "keep_id": pa.array(ids + [keep[i] for i in others], pa.int64()),
        "copies": pa.array(counts + [copies[i] for i in others], pa.int64()),
    })


def merge_into_index(index: DataFrame, groups: DataFrame, buckets: int) -> DataFrame:
    """All distinct texts after new ones arrived: digest, keep_id, copies.

    ``groups`` has one row per new digest; ``buckets`` is the number that the index was built with.
    """
    return index.groupBy("bucket").cogroup(groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket")).applyInArrow(_merge_bucket, GROUP)


def text_digest(text: Column) -> Column:
    """The SHA-256 digest of the UTF-8 text as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def exact_duplicates(spark: SparkSession, docs: DataFrame, earlier: Column) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), which document of the same text stays.

    Rows for which ``earlier`` is true are the history that gets indexed; the others are
    looked up in it.  Returns doc_id, keep_id (the largest doc_id with this text),
    group_size, kept and digest.  A null text equals an empty one.  Rows that repeat a
    doc_id and its text share one verdict; a row without doc_id stays only if no copy has one.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(earlier, F.lit(False)).alias("earlier"))
    rows = stored(spark, rows, "text-digests")
    groups = stored(spark, rows.groupBy("digest", "earlier").agg(F.max("doc_id").cast("long").alias("keep_id"), F.count(F.lit(1)).alias("copies")), "text-groups")
    buckets = groups.count() // BUCKET_KEYS + 1
    index = stored(spark, build_index(groups.filter("earlier").drop("earlier"), buckets), "text-index")
    texts = merge_into_index(index, groups.filter("not earlier").drop("earlier"), buckets)
    return rows.join(texts, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
