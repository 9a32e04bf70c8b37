import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from bankflow.llm import likelihood, neighbours, pieces
from bankflow.llm.arrow_text import text_bytes, word_hashes
from pyspark.sql import functions as F


def test_recall_against_brute_force(spark, medium):
    vectors = spark.read.parquet(f"{medium}/embeddings.parquet")
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in vectors.collect()}
    got = neighbours.nearest(spark, vectors, F.col("vec_id") % 20 == 0, vector_block=200, query_block=10).collect()
    ids = np.array(sorted(rows))
    table, hits, queries = np.stack([rows[i] for i in ids]), 0, [i for i in ids if i % 20 == 0]
    for q in queries:
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        distance = np.sqrt(((table - rows[q]) ** 2).sum(axis=1))
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in mine] == sorted((r["score"], r["vec_id"]) for r in mine)
        assert all(r["score"] == pytest.approx(distance[np.searchsorted(ids, r["vec_id"])], abs=1e-12) for r in mine)
        hits += len({r["vec_id"] for r in mine} & {int(i) for i in ids[np.argsort(distance)][:11] if i != q})
    assert hits >= 0.9 * 10 * len(queries)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, [0.0, 3.0]), (9, [1.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(spark, vectors, F.col("vec_id") % 2 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [
        (0, 1, 1), (0, 2, 2), (0, 3, 8), (2, 1, 0), (2, 2, 1), (2, 3, 8), (8, 1, 0), (8, 2, 1), (8, 3, 2)]
    assert neighbours.nearest(spark, vectors.filter("vec_id = 4"), F.lit(True)).count() == 0


def test_likelihood_prefers_learnt_order(spark):
    r = random.Random(1)
    pairs = [(f"a{i}", f"b{i}", f"c{i}") for i in range(30)]
    phrase = lambda: [w for _ in range(40) for w in r.choice(pairs)]
    docs = spark.createDataFrame([(i, " ".join(phrase())) for i in range(8000)], "doc_id long, text string")
    model = likelihood.train(docs)
    asked = []
    for i in range(40):
        words = phrase()
        asked += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(r.sample(words, len(words))))]
    asked += [(100, None), (101, " \n"), (102, "a1"), (103, "a1 b1 " * 50_000)]
    got = {x["doc_id"]: x for x in likelihood.score(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert sum(got[2 * i]["log_likelihood"] > got[2 * i + 1]["log_likelihood"] for i in range(40)) >= 38
    assert [(got[i]["n_tokens"], got[i]["log_likelihood"], got[i]["mean_log_prob"]) for i in (100, 101)] == [(0, 0.0, None)] * 2
    assert got[103]["n_tokens"] == 100_000 and got[102]["log_likelihood"] < 0


def plain_score(text, model):
    """The sum over words, one word and one probability at a time."""
    hashes = [int(word_hashes(*text_bytes(pa.array([w])))[0][0]) for w in text.split()]
    net, digits, total = model.net, model.digits, 0.0
    for i, own in enumerate(hashes):
        hidden = net["bias"].astype(float)
        for weight, k in zip(net["places"], (-2, -1, 1, 2)):
            hidden = hidden + weight * net["words"][hashes[i + k] >> 52 if 0 <= i + k < len(hashes) else likelihood.EDGE]
        hidden, prefix = np.tanh(hidden), 0
        for d in range(digits):
            digit = own >> (58 - 6 * d) & 63
            if d < 2:
                logits = hidden @ net["out"][d] + net["out_bias"][d]
                total += logits[digit] - np.log(np.exp(logits).sum())
                hidden = hidden + net["digit"][digit]
            else:
                total += model.later[d - 2][prefix % likelihood.PREFIXES][digit]
            prefix = prefix * 64 + digit
    return total


def test_scores_equal_a_plain_sum_over_words(spark):
    r = random.Random(3)
    texts = [" ".join(f"w{int(r.paretovariate(0.5)) % 9000}" for _ in range(r.randint(0, 60))) for _ in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = likelihood.train(docs)
    assert model.digits == 2 + (len({w for t in texts for w in t.split()}) > 64**2)
    got = {x["doc_id"]: x["log_likelihood"] for x in likelihood.score(docs, model).collect()}
    assert all(got[i] == pytest.approx(plain_score(texts[i], model), rel=1e-4, abs=1e-4) for i in range(0, 900, 30))


def test_every_text_and_more_words_shape_the_model(spark):
    many = spark.range(6000).selectExpr("id AS doc_id", "concat('word', id, ' again') AS text")
    model = likelihood.train(many)
    assert model.digits == 3
    seen = np.exp(model.later)
    assert seen.sum(axis=2) == pytest.approx(1, abs=1e-4)
    last = int(word_hashes(*text_bytes(pa.array(["word5999"])))[0][0]) >> 46
    assert seen[0, (last >> 6) % likelihood.PREFIXES, last & 63] > 1 / 64
    empty = likelihood.train(many.limit(0))
    assert empty.digits == 2 and likelihood.score(many.limit(5), empty).filter("log_likelihood < 0").count() == 5


def test_probabilities_add_up_to_one():
    every = np.arange(likelihood.BASE**2)
    around = np.full(len(every) + 2 * likelihood.WINDOW, 7, np.int16)
    model = likelihood.Model(likelihood.new_network(), np.zeros((0, likelihood.PREFIXES, likelihood.BASE), np.float32))
    assert np.exp(likelihood.log_probabilities(model, around, every)).sum() == pytest.approx(1, abs=1e-4)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_score(word, vocabulary):
    """The best score over all ways to cut a word, prefix by prefix."""
    best = [0.0]
    for end in range(1, len(word) + 1):
        ways = [best[a] + vocabulary.scores[word[a:end]][0] for a in range(end) if word[a:end] in vocabulary.scores]
        best.append(max([*ways, best[end - 1] + vocabulary.byte_score * len(word[end - 1].encode())]))
    return best[-1]


def test_words_get_their_best_pieces(vocabulary):
    r = random.Random(2)
    words = {pieces.MARK + "".join(r.choices("theinrsö日", k=r.randint(0, 14))) for _ in range(500)} | {"the", "th", "", "a" * 3000}
    score = {i: s for s, i in vocabulary.scores.values()} | dict.fromkeys(vocabulary.byte_ids, vocabulary.byte_score)
    for word, ids in pieces.encode_words(words, vocabulary).items():
        assert sum(score[i] for i in ids) == pytest.approx(best_score(word, vocabulary))
        assert b"".join(vocabulary.piece_bytes[i] for i in ids).decode() == word.replace(pieces.MARK, " ")


def test_texts_are_read_back(spark, odd, vocabulary):
    texts = [None, "", " ", "  a  b ", "\n\n", "▁", "a▁ ▁b\n▁", "\0x", "日本 😀\t", "x" * 50_000, "<s></s><0x0A>"]
    rows = list(enumerate(texts)) + [(r["doc_id"] + 100, r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, token_ids string")
    got = pieces.decode(pieces.encode(docs, vocabulary), vocabulary)
    assert {r["doc_id"]: r["decoded"] for r in got.collect()} == {i: t or "" for i, t in rows}
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_neighbours_in_a_table_sorted_by_cluster(spark):
    # Made up: one tight cluster first, then looser ones.
    r = np.random.default_rng(6)
    spread = np.repeat([0.02, 0.5, 0.8, 1.0], [900, 400, 400, 400])
    centres = np.repeat(r.normal(size=(4, 64)) * 2, [900, 400, 400, 400], axis=0)
    vectors = centres + r.normal(size=(2100, 64)) * spread[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest(spark, df, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = []
    for q in range(900, 2100, 20):
        distance = ((vectors - vectors[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        hits.append(len(found[q] & set(np.argsort(distance)[:10].tolist())) / 10)
    assert np.mean(hits) >= 0.9


def test_a_long_text_without_spaces_needs_little_memory(vocabulary):
    word = "".join(random.Random(4).choices("theinrsö日", k=200_000))
    tracemalloc.start()
    ids = pieces.encode_words([word, word[:100_000] + "x"], vocabulary)[word]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"".join(vocabulary.piece_bytes[i] for i in ids).decode() == word
    assert peak < 40 * len(word)
