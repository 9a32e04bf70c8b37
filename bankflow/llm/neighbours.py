"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.running import hash_fraction
from bankflow.operators.ranking import top_n_per_key
from bankflow.session import stored

_DISTANCE = np.array([[(a ^ b).bit_count() for b in range(256)] for a in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCode:
    """Codes of one bit per rotated direction, cut into substrings of eight bits."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def learn_code(sample: np.ndarray, k: int = 10, recall: float = 0.97, steps: int = 40) -> BinaryCode:
    """Rotate the main directions of ``sample`` so that the signs lose little, and choose the search radius.

    The radius is the Hamming distance within which ``recall`` of the k nearest neighbours lie
    among the sample.  In all data the neighbours are nearer, so it errs on the safe side.
    """
    # Tables are often sorted by cluster, and the trial queries below must come from all of them.
    sample = np.random.default_rng(5).permutation(sample)
    mean = sample.mean(axis=0)
    _, directions = np.linalg.eigh(np.atleast_2d(np.cov((sample - mean).T)) if len(sample) > 1 else np.eye(sample.shape[1]))
    centred = (sample - mean) @ directions
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=directions.shape))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
        turn = (left @ right).T
    code = BinaryCode(mean, directions @ turn, 0)
    asked, codes = sample[:200], code.substrings(sample)
    distances = ((asked[:, None] - sample[None]) ** 2).sum(axis=2) if len(sample) <= 500 else (asked**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * asked @ sample.T
    distances[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    near = np.argsort(distances, axis=1)[:, : min(k, max(1, len(sample) - 1))]
    apart = _DISTANCE[codes[: len(asked), None], codes[near]].sum(axis=2, dtype=np.int64)
    return BinaryCode(mean, directions @ turn, int(np.quantile(apart, recall, method="higher")))


def search_block(code: BinaryCode, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k nearest vectors of one block for each query: query ids, vector ids, distances.

    Two codes within the radius r agree in one of their m substrings up to r // m bits.
    So every vector within r is in one of the buckets near a query's substring.  The
    candidates within r are then compared as floats.  A query that finds fewer than k
    of them looks at the whole block.
    """
    keys, asked = code.substrings(vectors), code.substrings(queries)
    parts = keys.shape[1]
    order = np.argsort(keys, axis=0, kind="stable")
    starts = [np.searchsorted(keys[order[:, j], j], np.arange(257)) for j in range(parts)]
    found = []
    for query, wanted, bits in zip(query_ids, queries, asked):
        hit = np.zeros(len(ids), bool)
        for j in range(parts):
            for value in np.flatnonzero(_DISTANCE[bits[j]] <= code.radius // parts):
                hit[order[starts[j][value] : starts[j][value + 1], j]] = True
        near = np.flatnonzero(hit)
        near = near[_DISTANCE[keys[near], bits].sum(axis=1, dtype=np.int64) <= code.radius]
        near = near[ids[near] != query]
        if len(near) < k:
            near = np.flatnonzero(ids != query)
        distance = np.sqrt(((vectors[near] - wanted) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        found.append((np.full(len(best), query), ids[near][best], distance[best]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest(
    spark: SparkSession, vectors: DataFrame, is_query, k: int = 10, sample_rows: int = 10_000, query_block: int = 4096, vector_block: int = 16_384
) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank, vec_id, score (Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries.  The code is learned
    from about ``sample_rows`` vectors; all vectors are indexed.  Queries and vectors meet
    block by block, so memory doesn't grow with either.  Null or zero vectors and those with
    null or non-finite parts are left out, as are vectors whose length isn't the most common.
    Equal distances go to the smaller vec_id.  Vectors with a null vec_id are left out.
    """
    part = F.col("embedding")
    finite = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", part.cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = stored(spark, usable.filter(F.col("vec_id").isNotNull() & finite & F.exists(part, lambda x: x != 0)), "vectors")
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    schema = "query_id long, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("embedding") == widths[0]["width"])
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    picked = usable.filter(hash_fraction("vec_id", F.lit("code")) < sample_rows / n).select("embedding").limit(2 * sample_rows)
    sample = np.array([r["embedding"] for r in picked.collect() or usable.limit(1).collect()])
    code = learn_code(sample, k)

    rows, columns = -(-n_queries // query_block), -(-n // vector_block)
    place = lambda blocks, salt: F.floor(hash_fraction("vec_id", F.lit(salt)) * max(1, blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))
    asking = usable.filter("asks").select("vec_id", "embedding", place(rows, "query").alias("row"), every(columns).alias("column"))
    asked = usable.select("vec_id", "embedding", every(rows).alias("row"), place(columns, "vector").alias("column"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("vec_id").to_numpy(), values.reshape(table.num_rows, -1)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = search_block(code, *matrix(queries), *matrix(block), k) if queries.num_rows and block.num_rows else [[], [], []]
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = asking.groupBy("row", "column").cogroup(asked.groupBy("row", "column")).applyInArrow(search, schema)
    return top_n_per_key(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
