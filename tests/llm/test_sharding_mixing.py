import zlib
from collections import Counter, defaultdict

import pytest

from bankflow.llm import jobs, mixing, sharding


def test_a_further_shard_takes_rows_only_into_itself(spark, odd):
    rows = jobs.shard_assignment(spark, odd).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 24)
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 8, zlib.crc32(texts[r["doc_id"]]))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    assert 10 < sum(r["grown_shard"] == 24 for r in rows) < 80


def test_shards_follow_their_weights(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    n = Counter(r["shard"] for r in sharding.assign_shards(keys, "key", [1, 0, 3]).collect())
    assert n[1] == 0 and n[2] / n[0] == pytest.approx(3, rel=0.1)
    with pytest.raises(ValueError):
        sharding.rendezvous_shard("key", [0, 0])


def test_written_shards_hold_every_row_once(spark, scratch):
    df = spark.createDataFrame([(i % 90 or None, "x" * i) for i in range(100)], "key long, text string")
    sharding.write_shards(df, "key", [1.0] * 4, f"{scratch}/shards", files_per_shard=2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(str, back.select("key", "text").collect())) == sorted(map(str, df.collect()))


def targets(sizes, weights, repeats=3):
    """Share out the total by weight, again and again, until no target exceeds its limit."""
    goal, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        whole = sum(weights[s] for s in open_)
        for s in open_:
            goal[s] += left * weights[s] / whole
        left = sum(max(0.0, goal[s] - repeats * sizes[s]) for s in open_)
        for s in list(open_):
            if goal[s] >= repeats * sizes[s]:
                goal[s] = float(repeats * sizes[s])
                open_.remove(s)
    return goal


def test_sources_come_near_their_targets(spark):
    # One source holds most words; three are so small that their targets reach the limit.
    rows = [(i, ["big", "big", "big", "b", "é", None][i % 6] if i > 30 else ["s1", "s2", "s3"][i % 3], 5 + i % 40) for i in range(6000)]
    rows += [(9000, "empty", 0), (9001, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cycling_weights(docs)
    got = mixing.mix(spark, docs, weights).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n or 0
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = Counter()
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - want[s]) <= 100 for s in sizes)
    assert sum(taken.values()) <= sum(sizes.values())


def test_mix_job_is_repeatable(spark, odd):
    once, again = (sorted(map(tuple, jobs.source_mix(spark, odd).collect())) for _ in range(2))
    assert once == again and len(once) == 1000


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix(spark, none, mixing.cycling_weights(none)).count() == 0
    assert sharding.assign_shards(none, "doc_id", [1.0]).count() == 0


def test_empty_documents_wait_in_no_queue(spark, monkeypatch):
    queued = []

    def total(df, *args, real=mixing.running_total, **kwargs):
        queued.append(df)
        return real(df, *args, **kwargs)

    monkeypatch.setattr(mixing, "running_total", total)
    docs = spark.createDataFrame([(i, "a" if i % 2 else None, 0 if i < 500 else i % 7) for i in range(600)], "doc_id long, source string, size long")
    out = mixing.mix(spark, docs, mixing.cycling_weights(docs)).collect()
    assert queued[-1].filter("size = 0").count() == 0
    assert sorted(r["doc_id"] for r in out) == list(range(600))
    assert all(r["copies"] == 0 for r in out if r["size"] == 0) and sum(r["copies"] for r in out) > 60
