"""Gold: the published star schema (contract profile).

Surrogate keys are SHA-256 based, so assigning them needs no shuffle and a key
never changes between runs.  Dimension lookups are plain equi-joins; Spark's
adaptive execution broadcasts a dimension only when its measured size is small
and otherwise splits skewed fact partitions (the hot account).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.functions import dates
from bankflow.functions.keys import hash_key


def dim_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Nine-column customer dimension; age band replaces the birth date."""
    age = dates.age_days(F.col("dob"), as_of)
    return customers.select(
        hash_key(F.col("customer_id")).alias("customer_sk"),
        "customer_id", "gender", "province", "income_band", "segment", "risk_score", "kyc_status",
        dates.age_band_contract(age).alias("age_band"),
    )


def owned_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean accounts whose owner is a clean customer."""
    owners = customers.select(F.col("customer_id").alias("customer_ref"))
    return accounts.join(owners, "customer_ref", "left_semi")


def dim_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Eleven-column account dimension of owned accounts; phone numbers are not exposed."""
    return owned_accounts(accounts, customers).select(
        hash_key(F.col("account_id")).alias("account_sk"),
        "account_id",
        F.col("customer_ref").alias("customer_id"),
        "account_type", "account_status", "open_date", "product_tier", "digital_channel",
        "credit_limit", "current_balance", "last_activity_date",
    )


FACT_COLUMNS = [
    "transaction_sk", "transaction_id", "account_sk", "customer_sk", "transaction_date",
    "transaction_timestamp", "transaction_type", "merchant_category", "merchant_subcategory",
    "amount", "currency", "channel", "province", "dq_flag", "ingestion_timestamp",
]


def fact_transactions(kept_lines: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fifteen-column fact from the kept, annotated transaction lines.

    ``kept_lines`` carries the typed line columns plus ``dim_account_id`` and
    ``dim_customer_id`` from the account dimension (null for a kept orphan).
    """
    return kept_lines.select(
        hash_key(F.col("tid")).alias("transaction_sk"),
        F.col("tid").alias("transaction_id"),
        hash_key(F.col("dim_account_id")).alias("account_sk"),
        hash_key(F.col("dim_customer_id")).alias("customer_sk"),
        F.col("txn_date").alias("transaction_date"),
        F.col("txn_ts").alias("transaction_timestamp"),
        F.col("type_code").alias("transaction_type"),
        F.col("category_code").alias("merchant_category"),
        "merchant_subcategory",
        "amount",
        "currency",
        F.col("channel_code").alias("channel"),
        "province",
        "dq_flag",
        dates.timestamp_literal(run_ts).alias("ingestion_timestamp"),
    )
