"""The wide profile: a wider star schema kept for consumers of the legacy batch layout.

Dense integer keys (1..N in key order), names, birth dates and phone numbers in
the dimensions, ISO-only date parsing, five validity flags per transaction, and
a fact of valid rows in which orphans keep null keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import codes, dates, money, text
from bankflow.operators.dedupe import keep_greatest
from bankflow.operators.ranking import dense_keys
from bankflow.plans.silver import latest_accounts, latest_customers


def customers_wide(cust_feed: DataFrame) -> DataFrame:
    """Typed customers, one per trimmed key (the empty key included), without surrogate keys."""
    return latest_customers(cust_feed, keep_empty_key=True).select(
        F.col("__key").alias("customer_id"),
        F.trim("id_number").alias("id_number"), F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"), dates.iso_date(F.col("dob")).alias("dob"),
        text.normalize_code(F.col("gender")).alias("gender"), F.trim("province").alias("province"),
        text.normalize_code(F.col("income_band")).alias("income_band"),
        text.normalize_code(F.col("segment")).alias("segment"),
        money.integer_from_text(F.col("risk_score")).alias("risk_score"),
        text.normalize_code(F.col("kyc_status")).alias("kyc_status"),
        F.trim("product_flags").alias("product_flags"),
    )


def accounts_wide(acct_feed: DataFrame) -> DataFrame:
    """Typed accounts, one per trimmed key (the empty key included), without surrogate keys."""
    return latest_accounts(acct_feed, keep_empty_key=True).select(
        F.col("__key").alias("account_id"),
        F.trim("customer_ref").alias("customer_ref"),
        text.normalize_code(F.col("account_type")).alias("account_type"),
        text.normalize_code(F.col("account_status")).alias("account_status"),
        dates.iso_date(F.col("open_date")).alias("open_date"),
        text.normalize_code(F.col("product_tier")).alias("product_tier"),
        text.strip_whitespace(F.col("mobile_number")).alias("mobile_number"),
        text.normalize_code(F.col("digital_channel")).alias("digital_channel"),
        money.money_from_text(F.col("credit_limit")).alias("credit_limit"),
        money.money_from_text(F.col("current_balance")).alias("current_balance"),
        dates.iso_date(F.col("last_activity_date")).alias("last_activity_date"),
    )


def link_wide(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_id, account_id) of every account whose customer exists."""
    owners = customers.select(F.col("customer_id").alias("customer_ref"))
    linked = accounts.select("customer_ref", "account_id").join(owners, "customer_ref", "left_semi")
    return linked.withColumnRenamed("customer_ref", "customer_id")


def publish_customers(spark: SparkSession, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """The fifteen-column dimension of typed customers: a dense key, the age and its band are added."""
    age = dates.age_calendar(F.col("dob"), as_of)
    keys = dense_keys(spark, customers, "customer_id", "customer_sk")
    return customers.join(keys, "customer_id").select(
        "customer_sk", "customer_id", "id_number", "first_name", "last_name", "dob", age.alias("age"),
        dates.age_band_calendar(age).alias("age_band"), "gender", "province", "income_band", "segment", "risk_score",
        "kyc_status", "product_flags")


def publish_accounts(spark: SparkSession, accounts: DataFrame) -> DataFrame:
    """The twelve-column dimension of typed accounts with a dense key."""
    keys = dense_keys(spark, accounts, "account_id", "account_sk")
    rows = accounts.drop("ingestion_timestamp").withColumnRenamed("customer_ref", "customer_id")
    return rows.join(keys, "account_id").select("account_sk", *rows.columns)


def dim_customers_wide(spark: SparkSession, cust_feed: DataFrame, as_of: dt.date) -> DataFrame:
    return publish_customers(spark, customers_wide(cust_feed), as_of)


def dim_accounts_wide(spark: SparkSession, acct_feed: DataFrame) -> DataFrame:
    return publish_accounts(spark, accounts_wide(acct_feed))


def latest_lines(parsed: DataFrame) -> DataFrame:
    """The copy of each id that the wide profile keeps: latest timestamp (ISO dates only, nulls
    last), then greatest source_file, then greatest line."""
    df = parsed.filter(~F.col("malformed") & F.col("transaction_id").isNotNull())
    d = dates.iso_date(F.col("date_raw"))
    df = df.withColumn("__tid", F.trim("transaction_id")).withColumn(
        "__ts", dates.combine_timestamp(d, F.col("transaction_time"))).withColumn(
        "__amount", money.money_from_token(F.col("amount_token")))
    # Variant tokens are not orderable, so only their converted values travel with the winner.
    df = df.drop("amount_token", "subcategory_token")
    payload = [c for c in df.columns if c not in ("__tid", "__ts", "source_file", "line")]
    return keep_greatest(df, "__tid", ["__ts", "source_file", "line"], payload)


CHECKS = ["dq_valid_transaction_id", "dq_valid_account_id", "dq_valid_transaction_date", "dq_valid_amount", "dq_valid_currency"]


def transactions_wide(parsed: DataFrame) -> DataFrame:
    """Typed transactions, valid or not, from the copy kept of each id, with five checks and their conjunction."""
    currency = text.normalize_code(F.col("currency_raw"))
    rows = latest_lines(parsed).select(
        F.col("__tid").alias("transaction_id"), F.trim("account_id").alias("account_id"),
        dates.iso_date(F.col("date_raw")).alias("transaction_date"), "transaction_time", F.col("__ts").alias("transaction_timestamp"),
        text.normalize_code(F.col("transaction_type")).alias("transaction_type"),
        text.normalize_code(F.col("merchant_category")).alias("merchant_category"),
        F.col("__amount").alias("amount"), currency.alias("currency"), text.normalize_code(F.col("channel")).alias("channel"),
        "location_province", "location_city", "location_coordinates",
        codes.latitude(F.col("location_coordinates")).alias("latitude"),
        codes.longitude(F.col("location_coordinates")).alias("longitude"),
        F.lit(True).alias(CHECKS[0]), F.col("account_id").isNotNull().alias(CHECKS[1]),
        dates.iso_date(F.col("date_raw")).isNotNull().alias(CHECKS[2]), F.col("__amount").isNotNull().alias(CHECKS[3]),
        F.coalesce(currency == K.CURRENCY, F.lit(False)).alias(CHECKS[4]),
    )
    valid = F.lit(True)
    for c in CHECKS:
        valid = valid & F.col(c)
    return rows.withColumn("dq_is_valid", valid)


def validity_flags(parsed: DataFrame) -> DataFrame:
    """Five never-null checks per transaction id and their conjunction."""
    return transactions_wide(parsed).select("transaction_id", *CHECKS, "dq_is_valid")


def publish_transactions(transactions: DataFrame, dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The eighteen-column fact of valid transactions; unknown accounts and owners give null keys."""
    rows = transactions.filter("dq_is_valid").drop("customer_id")
    acc = dim_accounts.select("account_id", "account_sk", "customer_id")
    cus = dim_customers.select("customer_id", "customer_sk")
    return rows.join(acc, "account_id", "left").join(cus, "customer_id", "left").select(
        "transaction_id", "account_sk", "customer_sk", "account_id", "customer_id", "transaction_date",
        "transaction_time", "transaction_timestamp", "transaction_type", "merchant_category", "amount",
        "currency", "channel", "location_province", "location_city", "latitude", "longitude", "dq_is_valid",
    )


def fact_transactions_wide(parsed: DataFrame, dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return publish_transactions(transactions_wide(parsed), dim_accounts, dim_customers)


def count_report(flags: DataFrame) -> DataFrame:
    """Total, valid and invalid transactions of the wide Silver table."""
    return flags.agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(F.col("dq_is_valid")).alias("valid_count"),
        F.count_if(~F.col("dq_is_valid")).alias("invalid_count"))
