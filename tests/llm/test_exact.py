import hashlib
import random

import numpy as np

from bankflow.llm import exact, jobs
from pyspark.sql import functions as F


def digests(n):
    return np.frombuffer(b"".join(hashlib.sha256(str(i).encode()).digest() for i in range(n)), np.uint64).reshape(-1, 4)


def test_each_key_has_its_own_slot():
    for n in (0, 1, 2, 3, 100, 5000):
        keys = digests(n)
        sizes, taken, order = exact.perfect_hash(keys)
        slots = exact.slots_of(keys, sizes, taken)
        assert sorted(slots) == list(range(n))
        assert (keys[order[slots]] == keys).all()


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in rows)


def found(spark, rows, earlier):
    # A column that the result also has must not get in the way.
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    out = exact.exact_duplicates(spark, docs, earlier)
    return sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in out.collect())


def test_groups_equal_a_comparison_of_texts(spark):
    r = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 300_000, *(f"t{i}" for i in range(400))]
    rows = [(i * 7 - 50, r.choice(texts) if i % 3 else "the most frequent text") for i in range(3000)]
    for earlier in (F.col("doc_id") < 8000, F.lit(True), F.lit(False), F.lit(None).cast("boolean")):
        assert found(spark, rows, earlier) == expected(rows)
    assert found(spark, [], F.lit(True)) == []


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    out = exact.exact_duplicates(spark, docs, F.col("doc_id") == 3).drop("digest")
    assert sorted(map(tuple, out.collect()), key=repr) == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]


def test_job_over_all_documents(spark, small):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    out = jobs.surviving_copies(spark, small).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in out) == expected(rows)
    assert {r["doc_id"]: r["text_sha256"] for r in out} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
