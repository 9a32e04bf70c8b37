"""Spelling variants: words that differ by one letter, and the usual form of each.

Of two words that differ by one inserted, deleted or replaced letter, either the first or
the second half of one stands unchanged in the other.  So words meet by their halves: each
bucket holds the words that share some half, as an FM-index of the delimited word list.  A
search starts at the delimiter beside the shared half, matches that half exactly, and goes
on across the other half with one error allowed.  Words that share the first half are
indexed backwards, so one index covers both directions.

An FM-index keeps no words apart: a matched string is a range of suffix ranks, and every
further letter narrows it by two binary searches.  All words of a bucket are searched at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words of a bucket, on average, and at most in one index; larger buckets are cut into blocks.
BUCKET_WORDS, BLOCK_WORDS = 4_000, 40_000

FOUND = "word string, n_near long, near struct<less:long,word:string>"


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """word, n: runs of at least ``shortest`` letters that the texts hold ``least`` times or more.

    Only A-Z turn into lower case.  Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))).alias("run"))
    spelt = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = spelt.groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least)


class SuffixIndex:
    """An FM-index of words between delimiters; letters are numbers from 1, the delimiter is 0."""

    def __init__(self, text: np.ndarray):
        self.size, delimiters = len(text), np.flatnonzero(text == 0)
        self.words = len(delimiters)
        # Delimiters all differ, so suffixes are compared up to the end of their word only.
        rank = text + self.words
        rank[delimiters] = np.arange(self.words)
        step, distinct = 1, 0
        while distinct < self.size:
            following = np.zeros(self.size, np.int64)
            following[:-step] = rank[step:]
            keys = rank * (self.size + int(text.max(initial=0)) + 1) + following
            self.suffixes = np.argsort(keys, kind="stable")
            new = np.ones(self.size, np.int64)
            new[1:] = np.diff(keys[self.suffixes]) != 0
            distinct = int(new.sum())
            rank = np.empty(self.size, np.int64)
            rank[self.suffixes] = np.cumsum(new) - 1
            step = min(2 * step, self.size)
        self.before = text[self.suffixes - 1]
        rows = np.argsort(self.before, kind="stable")
        self.keys = self.before[rows] * self.size + rows
        self.letters = int(text.max(initial=0))
        self.word_at = np.cumsum(text == 0) - 1

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of the matched strings with one more letter before each."""
        base = letter * self.size
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, letter) for the letters that stand before the strings of each range; wide ranges get all letters."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= self.letters), np.flatnonzero(width > self.letters)
        at = np.repeat(narrow, width[narrow])
        row = np.arange(len(at)) + np.repeat(low[narrow] - (np.cumsum(width[narrow]) - width[narrow]), width[narrow])
        pairs = np.unique(at * (self.letters + 1) + self.before[row])
        which, letter = np.divmod(pairs, self.letters + 1)
        which = np.concatenate([which[letter > 0], np.repeat(wide, self.letters)])
        return which, np.concatenate([letter[letter > 0], np.tile(np.arange(1, self.letters + 1), len(wide))])

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that equals each matched string up to its delimiters, or -1."""
        at = np.searchsorted(self.keys, low)
        row = self.keys[np.minimum(at, self.size - 1)]
        return np.where(row < high, self.word_at[self.suffixes[np.minimum(row, self.size - 1)]], -1)


def search(index: SuffixIndex, letters: np.ndarray, ends: np.ndarray, sizes: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Pairs (query, word) that differ by one letter and share the query's last ``exact`` letters.

    A query is ``sizes`` letters of ``letters`` up to its end in ``ends``.
    """
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), index.words)
    query, first, last = (np.zeros(0, np.int64) for _ in range(3))  # matches that have their error behind them
    found = []
    for done in range(int(sizes.max(initial=0)) + 1):
        open_ = np.flatnonzero((low < high) & (exact <= done) & (done <= sizes))
        which, letter = index.letters_before(low[open_], high[open_])
        which = open_[which]
        a, b = index.extend(low[which], high[which], letter)
        which, letter, a, b = (x[a < b] for x in (which, letter, a, b))
        # One letter more than the query.
        query, first, last = np.concatenate([query, which]), np.concatenate([first, a]), np.concatenate([last, b])
        over = sizes[query] == done
        words = index.whole_words(first[over], last[over])
        found.append(np.stack([query[over], words])[:, words >= 0])
        query, first, last = query[~over], first[~over], last[~over]
        first, last = index.extend(first, last, letters[ends[query] - 1 - done])
        # Another letter, or none, in place of the query's.
        more = sizes[which] > done
        which, letter, a, b = which[more], letter[more], a[more], b[more]
        other = letter != letters[ends[which] - 1 - done]
        skip = open_[sizes[open_] > done]
        query = np.concatenate([query, which[other], skip])
        first, last = np.concatenate([first, a[other], low[skip]]), np.concatenate([last, b[other], high[skip]])
        alive = first < last
        query, first, last = query[alive], first[alive], last[alive]
        going = np.flatnonzero((low < high) & (sizes > done))
        low[going], high[going] = index.extend(low[going], high[going], letters[ends[going] - 1 - done])
        high[sizes <= done] = 0
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _near_words(rows: pa.Table) -> pa.Table:
    """For each asking word of a block: how many indexed words are near, and the most frequent of them."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    asks, indexed = (np.flatnonzero(rows[c].to_numpy()) for c in ("asks", "indexed"))
    backwards = rows["from_start"][0].as_py()
    text = "\0" + "\0".join(w[::-1] if backwards else w for w in words) + "\0"
    _, letters = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
    limits = np.flatnonzero(letters == 0)
    in_index = np.zeros(len(words), bool)
    in_index[indexed] = True
    index = SuffixIndex(letters[np.append(True, np.repeat(in_index, np.diff(limits)))])
    sizes = np.diff(limits)[asks] - 1
    half = sizes // 2
    query, word = search(index, letters, limits[1:][asks], sizes, half if backwards else sizes - half)
    query, word = asks[query], indexed[word]
    if not backwards:  # pairs that share the first half too are found there
        new = np.array([not words[w].startswith(words[q][: len(words[q]) // 2]) for q, w in zip(query.tolist(), word.tolist())], bool)
        query, word = query[new], word[new]
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[word], -counts[word], query))
    asked, start, near = np.unique(query[order], return_index=True, return_counts=True)
    best = word[order][start]
    return pa.table({
        "word": pa.array([words[i] for i in asked.tolist()], pa.string()), "n_near": pa.array(near, pa.int64()),
        "near": pa.StructArray.from_arrays([pa.array(-counts[best], pa.int64()), pa.array([words[i] for i in best.tolist()], pa.string())], ["less", "word"]),
    })


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """n_near and the most frequent near word (``near.word``, with ``-near.less`` occurrences) of each word that has any.

    ``words`` has distinct words and their counts (word, n).
    """
    size = F.length("word")

    def halves(side: str, of) -> Column:
        """The parts by which a word can be found from words of one letter less, as many, and one more."""
        lengths = F.array_distinct(F.array(*[of(size + d) for d in (-1, 0, 1)]))
        cut = (lambda n: F.substr("word", F.lit(1), n)) if side == "start" else (lambda n: F.right("word", n))
        return F.transform(lengths, lambda n: F.struct(F.lit(side == "start").alias("from_start"), cut(n).alias("half"), (n == of(size)).alias("asks")))

    first = lambda n: F.floor(n / 2).cast("int")
    parts = words.select("word", "n", F.inline(F.concat(halves("start", first), halves("end", lambda n: n - first(n)))))
    buckets = words.count() * 5 // BUCKET_WORDS + 1
    parts = stored(spark, parts.select("word", "n", "from_start", "asks", F.pmod(F.xxhash64("from_start", "half"), F.lit(buckets)).alias("bucket")), "word-halves")
    # A half that very many words share: each block indexes some of them, and all of them search every block.
    blocks = parts.groupBy("from_start", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    placed = parts.join(blocks, ["from_start", "bucket"]).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    visits = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
    placed = placed.withColumn("block", F.explode(visits)).withColumn("indexed", F.col("block") == F.col("own"))
    # One word can come with two halves of one bucket; it is indexed once.
    placed = placed.groupBy("from_start", "bucket", "block", "word", "n").agg(F.max("asks").alias("asks"), F.max("indexed").alias("indexed"))
    found = placed.groupBy("from_start", "bucket", "block").applyInArrow(_near_words, FOUND)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def follow(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Where each word of ``links`` (word, root) ends when links are followed to the last; links must not form a circle."""
    while True:
        links = stored(spark, links, "word-roots")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = links.join(further, "root", "left")
        if step.filter("next is not null").isEmpty():
            return links
        links = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(spark: SparkSession, words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word of ``words`` (word, n), if it is a variant.

    Words are near if they differ by exactly one inserted, deleted or replaced code point.
    ``form`` is the near word of largest n (ties: first in code-point order) if it occurs at
    least ``times`` (2 or more) as often as the word, else null.  ``root`` follows forms to
    the last.  Returns word, form, root, n, n_near, form_n.  Rows without a word or a count are left
    out, repeated words are added up, and other columns are ignored.
    """
    words = words.select("word", "n").dropna().groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = stored(spark, words, "words")
    rated = words.join(near_words(spark, words), "word", "left")
    usual = -F.col("near.less") >= F.col("n") * times
    rated = stored(spark, rated.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                       F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n")), "word-forms")
    roots = follow(spark, rated.filter("form is not null").select("word", F.col("form").alias("root")))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
