"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before kept, and the folder of
the input tables.  :func:`run` stores every stage's result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import language, minhash, mixing, pieces, repeats
from bankflow.llm.words import word_count
from bankflow.operators.ranking import repeat_rows
from bankflow.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in missing languages, unless no document has one to learn from."""
    model = language.learn(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told = language.predict(docs.withColumn("doc_id", F.struct(*docs.columns)), model).filter("lang_pred <> 'und'")
    known = F.col("doc_id").withField("lang", F.coalesce("doc_id.lang", "lang_pred"))
    return told.select(known.alias("row")).select("row.*")


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = minhash.near_duplicates(spark, docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop documents of which no word is left.

    Characters that a cut parts go as well.
    """
    row = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = repeats.remove_repeats(spark, docs.select("doc_id", "text", row), carried="row")
    cut = cut.select("row", "n_removed", F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), "kept")
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    left = cut.select("row", "n_removed", text.alias("text")).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select("row.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, up to three times."""
    sized = stored(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-documents")
    copies = mixing.mix(spark, sized, mixing.cycling_weights(sized)).filter("copies > 0").select("doc_id", F.col("copies").alias("__copies"))
    return repeat_rows(docs.join(copies, "doc_id"), "__copies").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text read back from them."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = pieces.encode_and_decode(docs.select("doc_id", "source", "lang", "text"), vocabulary).drop("text")
    return tokens.withColumnRenamed("decoded", "text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", first_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
