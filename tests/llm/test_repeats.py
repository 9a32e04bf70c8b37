import hashlib
import random

from bankflow.llm import repeats


def cut(texts):
    """Every 100-byte string is looked up among those that start earlier."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            s = data[p:p + 100]
            if s in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(s)
        out[i] = (sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_cuts_equal_a_search_of_every_string(spark, odd):
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (12, 20, 60, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 5000, "ab" * 700, shared[3], shared[3], shared[3][:200], shared[3][1:]]
    for _ in range(60):
        parts = [r.choice([text(r.randint(1, 60)), r.choice(shared), r.choice(shared)[r.randint(0, 50):][:r.randint(80, 400)]]) for _ in range(r.randint(1, 5))]
        texts.append(r.choice(["", " "]).join(parts))
    texts = {i * 7 - 20: t for i, t in enumerate(texts)} | {
        r["doc_id"] + 10_000: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(2)
    want = cut(texts)
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got.keys() == want.keys()
    assert [i for i in want if got[i] != want[i]] == []


def test_frequent_keys_are_never_held_in_one_task(spark, monkeypatch):
    r = random.Random(4)
    text = lambda n: "".join(r.choices("abcdefgh ", k=n))
    passage = text(700)
    texts = {i: text(r.randint(0, 150)) + passage[r.choice([0, 0, 90]):r.choice([700, 700, 500])] + text(r.randint(0, 150)) for i in range(60)}
    texts |= {60: "a" * 5000, 61: "ab" * 700, 62: passage[:150] + "é" + passage[:150], 63: None}

    def few(batches, search=repeats.repeats_of_pieces):
        for batch in batches:
            assert max(batch.column("key").value_counts().field("counts").to_pylist()) <= 20
            yield from search(iter([batch]))

    monkeypatch.setattr(repeats, "repeats_of_pieces", few)
    monkeypatch.setattr(repeats.remove_repeats, "__defaults__", (20,))
    got = repeats.remove_repeats(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()} == cut(texts)


def test_copies_of_few_texts_are_not_searched_string_by_string(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(repeats, "stored", lambda spark, df, name, store=repeats.stored: tables.append(name) or store(spark, df, name))
    shared = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(20))
    texts = {i: shared[:300] + ("one" if i % 2 else "two") + shared[300:] for i in range(60)}
    found = repeats.find_repeats(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), crowd=20).collect()
    assert "repeats-pieces" in tables and "repeats-strings" not in tables
    gone = {i: set() for i in texts}
    for row in found:
        gone[row["doc_id"]].update(range(row["start"], row["start"] + row["length"]))
    assert {i: len(g) for i, g in gone.items()} == {i: n for i, (n, _, _) in cut(texts).items()}


def test_texts_that_lose_nothing_stay_where_they_are(spark):
    shared = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(9))
    texts = {i: f"{i} " + (shared if i < 3 else hashlib.md5(bytes([i])).hexdigest() * 3) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    looked_up = repeats.with_runs(docs, spark.createDataFrame([(1, 5, 0, 1)], "doc_id long, key long, start int, run int"))
    assert [r["doc_id"] for r in looked_up.collect()] == [1]
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == cut(texts)


def test_repeats_name_an_earlier_occurrence(spark):
    passage = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(9))
    docs = spark.createDataFrame([(1, "x" + passage + "y"), (2, passage), (3, passage[:200] + " other")], "doc_id long, text string")
    rows = repeats.find_repeats(spark, docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {r["doc_id"] for r in rows} == {2, 3}
    for r in rows:
        assert (r["first_doc"], r["first_start"]) < (r["doc_id"], r["start"]) and r["length"] >= 100
        assert texts[r["doc_id"]][r["start"]:][:r["length"]] == texts[r["first_doc"]][r["first_start"]:][:r["length"]]


def test_no_texts(spark):
    assert repeats.remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
