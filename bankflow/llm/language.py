"""Language identification with one Bloom filter that answers for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.arrow_text import map_texts, slices, text_bytes
from bankflow.llm.running import hash_fraction
from bankflow.operators.ranking import top_n_per_key
from bankflow.session import stored

GRAM = 4
_PROBES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_SCRIPT = np.arange(256, dtype=np.uint8)
_SCRIPT[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``slots`` holds one bit per language, in as many 64-bit words per slot as that takes.

    Bit l % 64 of word l // 64 of a slot is set by the n-grams of language l.
    """

    languages: list[str]
    shares: np.ndarray
    slots: np.ndarray

    def false_positives(self) -> np.ndarray:
        """For each language, how often an n-gram that it lacks still finds its bit in all its slots."""
        words = self.slots.reshape(len(self.slots), -1)
        bits = [((words[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(bits) ** len(_PROBES)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram at every byte of lower-cased texts, as a number, and the text that it belongs to (-1 across two texts).

    Everything in ASCII but letters counts as a space.
    """
    data, starts = text_bytes(column)
    # A space before and after each text marks where its first and last word begin and end.
    sizes = np.diff(starts) + 2
    owner = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.full(len(owner), 32, np.uint8)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(len(sizes)), np.diff(starts)) + 1] = _SCRIPT[data]
    n = max(0, len(padded) - GRAM + 1)
    codes = np.zeros(n, np.uint32)
    for k in range(GRAM):
        codes = (codes << np.uint32(8)) | padded[k : k + n]
    return codes, np.where(owner[:n] == owner[GRAM - 1 :][:n], owner[:n], -1)


def slots_of(codes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The slots that an n-gram sets and reads, one array per probe."""
    mixed = codes ^ (codes >> np.uint32(15))
    for probe in _PROBES:
        yield (mixed * probe) >> np.uint32(32 - size.bit_length() + 1)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, owner = grams(batch.column("text"))
        names, languages = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        inside = owner >= 0
        pairs, n = np.unique((languages[owner[inside]].astype(np.uint64) << np.uint64(32)) | codes[inside], return_counts=True)
        langs = pa.array(names[(pairs >> np.uint64(32)).astype(int)], pa.string())
        yield pa.RecordBatch.from_arrays([langs, pa.array((pairs & np.uint64(2**32 - 1)).astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def learn(docs: DataFrame, texts_per_language: int = 4000, grams_per_language: int = 20_000, slots: int = 1 << 18) -> LanguageModel:
    """Learn the n-grams of each language from documents with text and lang.

    About ``texts_per_language`` documents of each language are read, picked by a hash of
    doc_id.  A language contains an n-gram if it is among its ``grams_per_language`` most
    frequent ones and at least a quarter as frequent as in any other language.  They
    reach the driver for 64 languages at a time.
    """
    labelled = docs.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).orderBy("lang").collect()
    languages = [r["lang"] for r in sizes]
    shares = np.array([r["docs"] for r in sizes], float)
    table = np.zeros((slots, max(1, -(-len(languages) // 64))), np.uint64)
    if not languages:
        return LanguageModel([], shares, table)
    quota = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["docs"]))])
    chosen = labelled.filter(hash_fraction("doc_id", F.lit("language")) < quota[F.col("lang")])
    counted = map_texts(chosen.select(F.lower("text").alias("text"), "lang"), count_grams, "lang string, gram long, n long")
    counted = stored(docs.sparkSession, counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counted.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    own = rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).filter("rate >= most / 4")
    own = stored(docs.sparkSession, top_n_per_key(own, ["lang"], [F.col("rate").desc(), F.col("gram")], grams_per_language).select("lang", "gram"), "language-own")
    for word in range(table.shape[1]):
        found = own.filter(F.col("lang").isin(languages[64 * word : 64 * word + 64])).toArrow()
        names, codes = found.column("lang").to_numpy(), found.column("gram").to_numpy().astype(np.uint32)
        for bit, name in enumerate(languages[64 * word : 64 * word + 64]):
            for at in slots_of(codes[names == name], slots):
                table[at, word] |= np.uint64(1 << bit)
    return LanguageModel(languages, shares / shares.sum(), table)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score.

    Each n-gram's slots are combined by AND, which leaves a bit for every language
    containing it.  A language's bits are counted over the text and reduced by the
    expected false positives.  The largest count wins, the more frequent language if
    equal; ``score`` is its share of all counts.  Null text, text without a letter and
    any text without a learned language give ``und`` and score 0.
    """
    n_languages, false = len(model.languages), model.false_positives() if model.languages else None
    names = np.array([*model.languages, "und"], object)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = model.slots.reshape(len(model.slots), -1).T.astype(np.uint8 if n_languages <= 8 else np.uint64, order="C")
        for batch in slices(batches):
            codes, owner = grams(batch.column("text"))
            sizes = np.diff(text_bytes(batch.column("text"))[1]) + 2
            begins = np.cumsum(sizes) - sizes
            seen = np.maximum(1, sizes - GRAM + 1)
            hits = []
            for word, small in enumerate(words):
                probes = slots_of(codes, len(small))
                found = small[next(probes)]
                for at in probes:
                    found &= small[at]
                found[owner < 0] = 0
                found = np.append(found, np.zeros(sizes.sum() - len(found), found.dtype))
                for i in range(min(64, n_languages - 64 * word)):
                    hits.append(np.add.reduceat((found >> found.dtype.type(i)) & found.dtype.type(1), begins, dtype=np.int64))
            hits = np.stack(hits, axis=1)
            clean = np.maximum(0, (hits / seen[:, None] - false) / (1 - false))
            best = np.argmax(clean + 1e-9 * model.shares, axis=1)
            top, total = clean[np.arange(len(best)), best], clean.sum(axis=1)
            score = np.where(total > 0, top / np.where(total > 0, total, 1), 0.0)
            known = batch.column("lettered").to_numpy(zero_copy_only=False)
            best[~known], score[~known] = n_languages, 0.0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    if not n_languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", F.lower("text").alias("text"), lettered.alias("lettered")), rate, f"doc_id {doc_id}, lang_pred string, score double")
