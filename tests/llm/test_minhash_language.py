import random
import re

import numpy as np
import pytest

from bankflow.llm import jobs, language, minhash
from bankflow.operators.components import connected_components
from bankflow.session import setting


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def linked(texts):
    """Components from a comparison of every text with every other."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one two", "a b c d e", "A b\tc  d e", "a b c d e f", "a a a a a a a a", "É x", "é x"]
    for size in (6, 8, 12, 40, 200, 900):
        base = r.choices(words, k=size)
        for edits in (0, 0, 1, 1, 2, 3, size // 20, size // 12):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(size)] = r.choice(words)
            texts.append(" ".join(copy))
        step = list(base)
        for _ in range(5):  # copies of copies drift away from the first text
            at = r.randrange(size)
            step[at:at + max(1, size // 30)] = r.choices(words, k=max(1, size // 30))
            texts.append(" ".join(step))
    texts = {i * 3: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, set_key string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(spark, docs).collect()}
    assert got == linked(texts)


def test_letters_from_one_form_are_linked_by_their_own_part(spark):
    # Made-up letters: all share most of their words, and only the two letters of a pair are similar enough.
    r = random.Random(8)
    form, texts = [f"f{i}" for i in range(250)], {}
    for pair in range(150):
        same = [f"p{pair}-{i}" for i in range(10)]
        for copy in range(2):
            texts[2 * pair + copy] = " ".join(form + same + [f"c{pair}-{copy}-{i}" for i in range(34)])
    order = r.sample(range(1000), len(texts))
    texts = {order[i]: t for i, t in texts.items()}
    want = linked(texts)
    assert len({group for _, group in want.values()}) == 150
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(spark, docs).collect()} == want


def test_near_duplicates_of_odd_rows(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in jobs.read_documents(spark, odd).select("doc_id", "text").collect()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, odd).collect()}
    assert got == linked(texts)


def test_no_texts_have_no_groups(spark):
    assert minhash.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 202), (202, 200), (201, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), **dict.fromkeys((200, 201, 202), 200)}


def test_held_out_languages(spark, medium):
    labels = {r["doc_id"]: r["lang"] for r in jobs.read_documents(spark, medium).select("doc_id", "lang").collect()}
    held = [r for r in jobs.predicted_languages(spark, medium).collect() if r["held_out"]]
    assert len(held) > 200
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in held) >= 0.99 * len(held)


def test_texts_without_letters_or_labels(spark):
    rows = [(1, "der die das und " * 9, "de"), (2, "the of and to " * 9, "en"), (3, None, "en"), (4, "the and", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, None), (2, ""), (3, "12 -- !"), (4, "THE END OF"), (5, "Die und"), (6, "日本"), (7, "und die " * 200_000)]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(docs, model).collect()}
    assert {i: x[0] for i, x in got.items() if i != 6} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 7: "de"}
    assert got[6][0] in ("de", "en") and all(0 <= x[1] <= 1 for x in got.values())
    nothing = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    r = random.Random(6)
    words = {f"l{i:03}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for i in range(130)}
    docs = spark.createDataFrame([(i, " ".join(w), name) for i, (name, w) in enumerate(words.items())], "doc_id long, text string, lang string")
    got = {x["doc_id"]: x["lang_pred"] for x in language.predict(docs, language.learn(docs)).collect()}
    assert got == dict(enumerate(words))


def test_false_positives_are_subtracted():
    model = language.LanguageModel(["a"], np.ones(1), np.array([1, 0, 0, 0], np.uint64))
    assert model.false_positives() == pytest.approx([0.25**3])


def test_texts_are_compared_without_moving_between_tasks(spark, monkeypatch):
    plans = {}

    def store(spark, df, name, store=minhash.stored):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(spark, df, name)

    monkeypatch.setattr(minhash, "stored", store)
    texts = [(i, f"one two three four five six seven eight nine ten {i // 2}") for i in range(20)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        groups = minhash.near_duplicates(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in groups} == {0}
    assert "SortMergeJoin" not in plans["minhash-sets"]
