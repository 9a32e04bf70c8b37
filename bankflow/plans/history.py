"""Versions of customer data over deliveries, with the dates between which each was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import codes, money, text
from bankflow.operators.dedupe import keep_greatest
from bankflow.plans.profiling import delivery_date

TRACKED = ["gender", "province", "income_band", "segment", "risk_score", "kyc_status"]
HISTORY_SCHEMA = ("customer_id string, version int, gender string, province string, income_band string, segment string, "
                  "risk_score int, kyc_status string, source_file string, valid_from date, valid_to date, is_current boolean")


def delivered_versions(cust_feed: DataFrame) -> DataFrame:
    """The tracked data of each customer in each delivered file, chosen and typed as in the clean customers."""
    keyed = cust_feed.withColumn("__key", F.trim("customer_id")).filter("__key <> ''")
    keyed = keyed.withColumn("__of", F.struct("__key", "source_file"))
    rows = keep_greatest(keyed, "__of", list(K.CUSTOMER_FIELDS))
    codes_of = {c: text.normalize_code(F.col(c)).alias(c) for c in ("gender", "income_band", "segment", "kyc_status")}
    typed = codes_of | {"province": codes.province(F.col("province")).alias("province"), "risk_score": money.integer_from_text(F.col("risk_score")).alias("risk_score")}
    return rows.select(F.col("__of.__key").alias("customer_id"), *[typed[c] for c in TRACKED], F.col("__of.source_file").alias("source_file"))


def extend_history(history: DataFrame, cust_feed: DataFrame) -> DataFrame:
    """The history after further deliveries, whose file names must sort behind those already in it.

    A delivery opens a version for customers it names for the first time or with other
    tracked values than the delivery before; nulls count as equal.  Only current
    versions are compared, and a customer has one row per delivery there, however often
    a file repeats it.
    """
    new = delivered_versions(cust_feed).select("*", F.lit(None).cast("int").alias("version"), delivery_date(F.col("source_file")).alias("valid_from"))
    known = history.filter("is_current").select(new.columns)
    by_file = Window.partitionBy("customer_id").orderBy("source_file")
    values = F.struct(*TRACKED)
    rows = known.unionByName(new).withColumn("__opens", ~values.eqNullSafe(F.lag(values).over(by_file)))
    first = F.first("version").over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    count = F.sum(F.col("__opens").cast("int")).over(by_file)
    rows = rows.withColumn("__version", (F.coalesce(first, F.lit(1)) + count - 1).cast("int")).filter("__opens")
    latest = F.lead("source_file").over(by_file).isNull()
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(by_file)).withColumn("is_current", latest)
    rows = rows.withColumn("version", F.col("__version")).select(history.columns)
    return history.filter("not is_current").unionByName(rows)


def customer_history(cust_feed: DataFrame) -> DataFrame:
    """All versions of every customer over all deliveries."""
    return extend_history(cust_feed.sparkSession.createDataFrame([], HISTORY_SCHEMA), cust_feed)
