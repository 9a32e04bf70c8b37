"""Jobs over a folder of tables: each takes the session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm import alignment, exact, language, likelihood, minhash, mixing, neighbours, pieces, quality, repeats, sharding
from bankflow.llm.words import word_count
from bankflow.session import stored


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_documents(spark, folder).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    rated = stored(spark, quality.with_counts(docs).withColumns(quality.signals()), "quality")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    cutoffs = quality.safe_cutoffs(rated.join(labels, "doc_id", "left_semi"), "stratum")
    judged = quality.judge(rated, cutoffs, "stratum").withColumn("base_failed", quality.base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by",
    )


def shard_assignment(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard, slot and size of every document, and the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(stored(spark, docs, "shard-sizes"), "doc_id", [1.0] * shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        sharding.rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document when the sources weigh 1, 2 and 3 in turn."""
    docs = stored(spark, read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-documents")
    mixed = mixing.mix(spark, docs, mixing.cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stays as the group's first."""
    groups = minhash.near_duplicates(spark, read_documents(spark, folder))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs.filter(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier passage, and the digest of what is left."""
    cut = repeats.remove_repeats(spark, read_documents(spark, folder))
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(spark, vectors, F.col("vec_id") % 100 == 0)


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a network trained on the same documents predicts the words of each."""
    docs = read_documents(spark, folder)
    return likelihood.score(docs, likelihood.train(docs))


def tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they give back its text.

    ``model`` is a SentencePiece model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    vocabulary = pieces.load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_documents(spark, folder).select("doc_id", "text")
    back = pieces.encode_and_decode(docs, vocabulary)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return back.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), restored.alias("restored"), "token_ids")


def surviving_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays: the one with the largest id.

    The lower half of the ids counts as the history, the upper half as a new delivery.
    """
    docs = read_documents(spark, folder)
    middle = docs.agg(F.expr("min(doc_id) + (max(doc_id) - min(doc_id)) div 2")).first()[0]
    copies = exact.exact_duplicates(spark, docs, F.col("doc_id") <= F.lit(middle))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, byte_level: str | None = None, pieces_model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document.

    The files default to byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        first = f.read()
    with open(pieces_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        second = f.read()
    return alignment.Alignment(spark, read_documents(spark, folder), first, second).documents().drop("groups")
