import re
from math import comb

import pytest
from pyspark.sql import functions as F

from bankflow.llm import jobs, quality


def counted(text):
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_word_by_word_counts(spark, odd):
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e f", "a a a a a", "a a a a a a a", "a b c d e a b c d e x a b c d e",
             "a\nb\na\n a\na\n", "*** ||| é é <x>", "w " * 3000, "\x0bq\x0c", "1 2 3 4 5 6 7 1 2 3 4 5 6 8 9"]
    rows = list(enumerate(texts)) + [(r["doc_id"] + 100, r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    got = quality.with_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: counted(t) for i, t in rows}


def test_binomial_chance_is_exact(spark):
    cases = [(0, 10, 0.1), (3, 40, 0.1), (40, 40, 0.1), (5, 3000, 0.004)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_lose_few_good_documents(spark):
    # Stratum a: 1 in 1,000 good documents has many symbols; b: 1 in 10; c has too few labels to prove anything.
    n = 6000
    rows = [(i, "a", 0.3 if i % 1000 == 0 else 0.0) for i in range(n)] + [(n + i, "b", 0.3 if i % 10 == 0 else 0.0) for i in range(n)]
    rows += [(3 * n + i, "c", 0.0) for i in range(20)]
    good = spark.createDataFrame(rows, "doc_id long, stratum string, symbol_ratio double")
    cutoffs = quality.safe_cutoffs(good, "stratum", max_loss=0.01, cutoffs={"symbol_ratio": (0.1, 0.2, 0.5)})
    assert {(r["stratum"], r["cutoff"]) for r in cutoffs.collect()} == {("a", 0.1), ("b", 0.5)}
    judged = quality.judge(good, cutoffs, "stratum", ["symbol_ratio"])
    assert {r["stratum"] for r in judged.filter("size(rejected_by) > 0").collect()} == {"a"}
    assert judged.count() == len(rows)


def test_every_good_document_counts_for_a_cutoff(spark):
    # 0.94 % lost where 1 % is allowed: proven by 400,000 documents, not by 50,000.
    value = F.when(F.col("id") % 10_000 < 94, 0.3).otherwise(0.0)
    good = spark.range(400_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("stratum"), value.alias("symbol_ratio"))
    cutoffs = quality.safe_cutoffs(good, "stratum", max_loss=0.01, cutoffs={"symbol_ratio": (0.1, 0.2, 0.5)})
    assert [r["cutoff"] for r in cutoffs.collect()] == [0.1]


def test_job_on_odd_rows(spark, odd):
    out = jobs.quality_verdicts(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert out.filter("kept is null or base_failed is null or (kept and base_failed)").count() == 0
