"""Keyed account snapshot maintained by merging deliveries in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import dates, money
from bankflow.operators.dedupe import keep_greatest
from bankflow.operators.upsert import upsert

SNAPSHOT_SCHEMA = ("account_id string, customer_ref string, current_balance decimal(18,2), "
                   "last_activity_date date, last_source_file string")


def delivery_rows(acct_feed: DataFrame, source_file: str) -> DataFrame:
    """One snapshot row per non-empty account key of one delivery."""
    d = acct_feed.filter(F.col("source_file") == source_file).withColumn("__key", F.trim("account_id"))
    d = d.filter(F.col("__key") != "")
    w = keep_greatest(d, "__key", list(K.ACCOUNT_FIELDS), ["source_file"])
    return w.select(
        F.col("__key").alias("account_id"), F.trim("customer_ref").alias("customer_ref"),
        money.money_from_text(F.col("current_balance")).alias("current_balance"),
        dates.parse_date(F.col("last_activity_date")).alias("last_activity_date"),
        F.col("source_file").alias("last_source_file"),
    )


def merge_delivery(snapshot: DataFrame, acct_feed: DataFrame, source_file: str) -> DataFrame:
    """Replace or insert the delivery's accounts; accounts it does not mention stay."""
    return upsert(snapshot, delivery_rows(acct_feed, source_file), ["account_id"])


def merge_deliveries(spark: SparkSession, acct_feed: DataFrame, folder: str) -> DataFrame:
    """Apply every delivery in ascending file-name order to an initially empty stored snapshot.

    Each merged version is written under ``folder`` and read back, so every
    step reads a stored snapshot and the plan never grows with the number of
    deliveries.  Only the delivery names (one per file) reach the driver.
    """
    names = [r["source_file"] for r in acct_feed.select("source_file").distinct().orderBy("source_file").collect()]
    snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    base = folder.rstrip("/")
    for i, name in enumerate(names):
        path = f"{base}/v={i:06d}"
        merge_delivery(snapshot, acct_feed, name).write.mode("overwrite").parquet(path)
        snapshot = spark.read.parquet(path)
    return snapshot
