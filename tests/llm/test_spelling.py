import random
import re
from collections import Counter

from bankflow.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, times=10):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def variants(spark, counts):
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark, words).collect()}


def random_words(r, n):
    counts = {}
    for _ in range(n):
        word = "".join(r.choices("abé", k=r.randint(5, 11)))
        counts[word] = r.choice((1, 2, 2, 3, 20, 25, 30, 300, 4000))
        for _ in range(2):
            at = r.randrange(len(word))
            counts.setdefault(r.choice((word[:at] + word[at + 1:], word[:at] + "ÿ" + word[at:], word[:at] + "z" + word[at + 1:])), r.randint(1, 40))
    return counts


def test_equals_a_comparison_of_all_pairs(spark):
    counts = random_words(random.Random(1), 500) | {"a": 5, "b": 60, "ab": 700, "": 1} | {"q" * 3000: 2, "q" * 3001: 50}
    assert variants(spark, counts) == brute_force(counts)


def test_shared_halves_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)
    r = random.Random(2)
    counts = {"common" + w: n for w, n in random_words(r, 100).items()} | {w + "common": n for w, n in random_words(r, 100).items()}
    assert variants(spark, counts) == brute_force(counts)


def test_no_words_nulls_and_repeats(spark):
    assert variants(spark, {}) == {}
    rows = spark.createDataFrame([("letters", 1), ("letters", 2), (None, 3), ("lettters", None), ("leters", 30)], "word string, n long")
    out = spelling.spelling_variants(spark, rows).collect()
    assert sorted(map(tuple, out)) == [("leters", None, "leters", 30, 1, None), ("letters", "leters", "leters", 3, 1, 30)]


def test_word_counts(spark):
    texts = ["Letters letters LETTERS, short Élégance élégance", None, "", "élégance-letters9letters ×÷×÷×÷× ×÷×÷×÷×", "x" * 200_000 + " " + "X" * 200_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    runs = Counter(m.encode().lower().decode() for t in texts for m in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {w: n for w, n in runs.items() if len(w) >= 7 and n > 1}
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == expected
