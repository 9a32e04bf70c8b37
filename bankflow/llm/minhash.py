"""Near-duplicate documents by one-permutation MinHash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.arrow_text import map_texts, mix64, powers, shingle_sets, slices
from bankflow.operators.components import connected_components
from bankflow.operators.membership import likely_among
from bankflow.session import stored

BINS, BANDS = 128, 32
#: For each bin, the order in which it looks for a filled bin to copy when it is empty itself.
_DONORS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_BIN_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin from a single hash of every shingle of a sorted, non-empty set.

    The first bits of a hash choose the bin.  An empty bin copies a filled one that it
    finds in its own random order, so two sets agree in it as often as in any other.
    """
    at = np.searchsorted(shingles, _BIN_EDGES)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    minima = shingles[np.minimum(at, len(shingles) - 1)]
    if filled.all():
        return minima
    empty = np.flatnonzero(~filled)
    donors = _DONORS[empty]
    source = donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]
    minima[empty] = mix64(minima[source] + np.uint64(1))
    return minima


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of neighbouring bins, for each row of signatures."""
    rows = BINS // BANDS
    banded = signatures.reshape(len(signatures), BANDS, rows)
    return mix64((banded * powers(0xA0761D6478BD642F, rows + 1)[1:]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, a hash of the whole shingle set and the band keys of every text."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        keys = np.zeros((len(sets), BANDS), np.uint64)
        if full:
            keys[full] = band_keys(np.stack([signature(sets[i]) for i in full]))
        counts = np.array([len(s) for s in sets], np.int64)
        set_keys = mix64(np.array([s.sum(dtype=np.uint64) for s in map(mix64, sets)], np.uint64) + counts.astype(np.uint64))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(counts), pa.array(set_keys.view(np.int64)),
            pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
        ], ["doc_id", "n_shingles", "set_key", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and the whole shingle set of every text."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["doc_id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets share at least ``percent`` of their union."""
    left, right = sets.toDF("u", "a"), sets.toDF("v", "b")
    common = F.size(F.array_intersect("a", "b"))
    compared = pairs.join(left, "u").join(right, "v").select("u", "v", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
    return compared.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("u", "v")


def rarest_first(spark: SparkSession, sets: DataFrame, percent: int, slots: int = 1 << 18) -> DataFrame:
    """The rarest shingles of every set, as far as a similar set must share one of them: doc_id, size, token, rest.

    ``rest`` counts the shingles of the set from this one on.  Shingles are ordered by
    how many shingles fall into their hash slot, then by hash, which is one order for all sets.
    """
    slot = F.transform("shingles", lambda s: F.shiftrightunsigned(s, 64 - slots.bit_length() + 1))
    uses = sets.select(F.explode(slot).alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).toPandas()
    crowd = np.zeros(slots, np.int64)
    crowd[uses["slot"].to_numpy(np.int64)] = uses["n"]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            rows, tokens, rests, sizes = [], [], [], []
            ends = np.cumsum([0, *batch.column("shingles").value_lengths().to_pylist()])
            values = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                own, n = values[a:b], b - a
                first = np.lexsort((own, crowd[own >> np.uint64(64 - slots.bit_length() + 1)]))[: n - -(-percent * n // 100) + 1]
                rows.append(np.full(len(first), i))
                tokens.append(own[first])
                rests.append(n - np.arange(len(first)))
                sizes.append(np.full(len(first), n))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(sizes)),
                pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(rests)),
            ], ["doc_id", "size", "token", "rest"])

    return map_texts(sets, begin, f"{doc_id_field(sets)}, size long, token long, rest long")


def mixed(state: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` under which several groups meet, each with its largest group: key, main."""
    members = state.groupBy(key, "group").agg(F.count(F.lit(1)).alias("n"))
    return members.groupBy(key).agg(F.max(F.struct("n", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1").drop("groups")


def pairs_apart(spark: SparkSession, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Every pair (u, v) of different groups that can share ``percent`` of its union, by the sizes and rarest shingles.

    The first shingle that two sets share, in the common order, bounds how many they can
    share in all.  So texts that have only a frequent part in common don't meet, however many they are.
    """
    tokens = stored(spark, rarest_first(spark, sets, percent).join(groups, "doc_id"), "minhash-rarest")
    met = stored(spark, tokens.join(mixed(tokens, "token"), "token"), "minhash-met")
    a, b = met.filter("group <> main").alias("a"), met.alias("b")
    possible = (100 + percent) * F.least("a.rest", "b.rest") >= percent * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.group") != F.col("b.group")) & possible)
    return pairs.select(F.least("a.doc_id", "b.doc_id").alias("u"), F.greatest("a.doc_id", "b.doc_id").alias("v")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by similar 5-word shingle sets: doc_id, n_shingles, component_id.

    Documents with equal sets form one class, and only its smallest doc_id is
    compared with others.  Classes that share a band key meet in a bucket.  There
    every member is first compared with one centre only, the member that shares buckets
    with most others, so a bucket of n members gives n - 1 pairs.  The original of
    a family of edited copies becomes its centre.  Where a bucket still holds several
    groups, :func:`pairs_apart` finds all pairs of its members that can be linked.
    Every link is confirmed on the whole sets.

    Texts without words, and null texts, are linked with nothing.  Extra columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    marked = stored(spark, map_texts(docs, fingerprints, f"{doc_id_field(docs)}, n_shingles long, set_key long, bands array<long>"), "minhash")
    classes = stored(spark, marked.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first")), "minhash-classes")
    banded = marked.select("doc_id", "bands").join(classes.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    crowded = stored(spark, banded.join(shared, "band"), "minhash-crowded")
    company = crowded.groupBy("doc_id").agg(F.sum("members").alias("company"))
    buckets = stored(spark, crowded.drop("members").join(company, "doc_id"), "minhash-buckets")
    sets = stored(spark, map_texts(likely_among(docs, buckets.select("doc_id"), "doc_id"), full_sets, f"{doc_id_field(docs)}, shingles array<long>"), "minhash-sets")

    centres = buckets.groupBy("band").agg(F.max(F.struct("company", (-F.col("doc_id")).alias("id")))["id"].alias("id")).select("band", (-F.col("id")).alias("v"))
    pairs = buckets.join(centres, "band").filter("doc_id <> v").select(F.least("doc_id", "v").alias("u"), F.greatest("doc_id", "v").alias("v"))
    links = stored(spark, confirmed(pairs.distinct(), sets, percent), "minhash-links")
    groups = connected_components(spark, links).withColumnRenamed("node", "doc_id")
    state = buckets.select("band", "doc_id").join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    state = stored(spark, state, "minhash-groups")
    # A bucket of two was compared in full.
    larger = state.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 2").select("band")
    apart = stored(spark, state.join(mixed(state, "band").join(larger, "band"), "band").select("doc_id", "group").distinct(), "minhash-apart")
    further = confirmed(pairs_apart(spark, sets.join(apart, "doc_id", "left_semi"), apart, percent), sets, percent)
    groups = connected_components(spark, links.union(stored(spark, further, "minhash-links")))
    merged = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select("set_key", F.coalesce("component", "first").alias("component_id"))
    return (
        marked.drop("bands").withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key"))).join(merged, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def doc_id_field(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
