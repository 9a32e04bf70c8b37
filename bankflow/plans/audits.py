"""Integrity audits of the Gold tables, each returning violation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow import constants as K

# The published Gold contract: column names, order and types.
GOLD_CONTRACT: dict[str, str] = {
    "dim_customers": "customer_sk bigint, customer_id string, gender string, province string, income_band string, "
                     "segment string, risk_score int, kyc_status string, age_band string",
    "dim_accounts": "account_sk bigint, account_id string, customer_id string, account_type string, "
                    "account_status string, open_date date, product_tier string, digital_channel string, "
                    "credit_limit decimal(18,2), current_balance decimal(18,2), last_activity_date date",
    "fact_transactions": "transaction_sk bigint, transaction_id string, account_sk bigint, customer_sk bigint, "
                         "transaction_date date, transaction_timestamp timestamp, transaction_type string, "
                         "merchant_category string, merchant_subcategory string, amount decimal(18,2), "
                         "currency string, channel string, province string, dq_flag string, "
                         "ingestion_timestamp timestamp",
}

# Gold columns that may hold nulls.
NULLABLE = {
    "fact_transactions": {"merchant_category", "merchant_subcategory", "province", "dq_flag"},
    "dim_accounts": {"credit_limit", "last_activity_date"},
    "dim_customers": set(),
}

# Enumerated Gold columns and the feed whose domain they follow.
_DOMAIN_FEED = {"dim_customers": K.CUSTOMERS, "dim_accounts": K.ACCOUNTS, "fact_transactions": K.TRANSACTIONS}


def key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    out = None
    for name, (df, key) in tables.items():
        k = F.col(key)
        part = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(k.isNull()).alias("null_keys"),
                      (F.count(k) - F.count_distinct(k)).alias("duplicate_keys"))
        part = part.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "row_count", "null_keys",
                           "duplicate_keys")
        out = part if out is None else out.unionByName(part)
    return out


def _unresolved(child: DataFrame, ref: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    c = child.select(F.col(ref).alias("__ref"))
    j = c.join(keys.withColumn("__hit", F.lit(True)), "__ref", "left")
    return j.agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col("__hit").isNull()).alias("unresolved")).select(
        F.lit(relation).alias("relation"), "child_rows", "unresolved")


def foreign_key_audit(fact: DataFrame, dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return (_unresolved(fact, "account_sk", dim_accounts, "account_sk", "fact_to_accounts")
            .unionByName(_unresolved(fact, "customer_sk", dim_customers, "customer_sk", "fact_to_customers"))
            .unionByName(_unresolved(dim_accounts, "customer_id", dim_customers, "customer_id", "accounts_to_customers")))


def contract_columns(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a Gold table's contract, in order."""
    return [tuple(part.strip().split(" ", 1)) for part in GOLD_CONTRACT[table].split(", ")]


def _schema_matches(df: DataFrame, table: str) -> bool:
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return got == contract_columns(table)


def contract_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Schema, not-null, currency, flag-code, domain and risk-range violations per Gold table."""
    out = None
    for name, df in tables.items():
        checks = []
        for f in df.columns:
            if f not in NULLABLE.get(name, set()):
                checks.append((f"not_null:{f}", F.count_if(F.col(f).isNull())))
        if name == "fact_transactions":
            checks.append(("currency", F.count_if(~F.col("currency").eqNullSafe(K.CURRENCY))))
            checks.append(("dq_flag", F.count_if(F.col("dq_flag").isNotNull() & ~F.col("dq_flag").isin(list(K.ISSUE_ORDER)))))
        feed = _DOMAIN_FEED[name]
        for (dfeed, field), values in K.DOMAINS.items():
            if dfeed == feed and field in df.columns:
                c = F.col(field)
                checks.append((f"domain:{field}", F.count_if(c.isNotNull() & ~c.isin(list(values)))))
        if name == "dim_customers":
            checks.append(("risk_score", F.count_if(~F.col("risk_score").between(1, 10))))
        agg = df.agg(*[c.alias(f"c{i}") for i, (_, c) in enumerate(checks)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").cast("long").alias("violations"))
            for i, (n, _) in enumerate(checks)])).alias("x")).select("x.*")
        schema_row = df.sparkSession.range(1).select(
            F.lit("schema").alias("check_name"),
            F.lit(0 if _schema_matches(df, name) else 1).cast("long").alias("violations"))
        part = schema_row.unionByName(stacked).select(F.lit(name).alias("table_name"), "check_name", "violations")
        out = part if out is None else out.unionByName(part)
    return out


def province_audit(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per = fact.groupBy("customer_sk", "province").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(dim_customers.select("customer_sk", F.col("province").alias("cust_province")), "customer_sk", "left")
    both = F.col("province").isNotNull() & F.col("cust_province").isNotNull()
    return j.agg(
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).cast("long").alias("compared"),
        F.coalesce(F.sum(F.when(both & (F.col("province") != F.col("cust_province")), F.col("n"))), F.lit(0)).cast("long").alias("mismatched"),
        F.coalesce(F.sum(F.when(~both, F.col("n"))), F.lit(0)).cast("long").alias("missing"),
    )
