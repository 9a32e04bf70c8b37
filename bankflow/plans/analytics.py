"""Validation queries and analytic reports over the Gold star schema.

Aggregations run before joins wherever the grouping key allows it, so the
fact (which grows fastest, and holds the hot account) is reduced by a partial
aggregate before any dimension lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import dates
from bankflow.operators.ranking import top_n_per_key

SUM = "decimal(28,2)"


def pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole, rounded half up to two places, as decimal(5,2)."""
    return F.round(part.cast("decimal(30,0)") * 100 / whole.cast("decimal(30,0)"), 2).cast("decimal(5,2)")


def volume_by_type(fact: DataFrame) -> DataFrame:
    """Count, total amount and share of fact rows per transaction type."""
    g = fact.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").cast(SUM).alias("total_amount"))
    # The window runs over the aggregated rows: one per transaction type.
    total = F.sum("record_count").over(Window.partitionBy(F.lit(1)))
    return g.select("transaction_type", "record_count", "total_amount",
                    pct(F.col("record_count"), total).alias("pct_of_total")).orderBy("transaction_type")


def province_distribution(dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct accounts per customer province."""
    j = dim_accounts.select("account_id", "customer_id").join(dim_customers.select("customer_id", "province"), "customer_id")
    return j.groupBy("province").agg(F.count_distinct("account_id").alias("account_count")).orderBy("province")


def province_distribution_approx(dim_accounts: DataFrame, dim_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per province; fixed-size sketches per group."""
    j = dim_accounts.select("account_id", "customer_id").join(dim_customers.select("customer_id", "province"), "customer_id")
    return j.groupBy("province").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_account_count")).orderBy("province")


def unlinked_accounts(dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Accounts whose customer is missing from the customer dimension (expected 0)."""
    missing = dim_accounts.join(dim_customers.select("customer_id"), "customer_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("unlinked_accounts"))


def flagged_vs_clean(fact: DataFrame) -> DataFrame:
    """Counts of clean and flagged fact rows, stacked as two labelled rows."""
    c = fact.agg(F.count_if(F.col("dq_flag").isNull()).alias("clean_records"),
                 F.count_if(F.col("dq_flag").isNotNull()).alias("fact_transactions"))
    return c.unpivot([], ["clean_records", "fact_transactions"], "source", "flagged_count").orderBy("source")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every named table and whether it is above zero."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("non_empty", F.col("row_count") > 0)


def last_n_per_account(fact: DataFrame, dim_accounts: DataFrame, n: int = 50) -> DataFrame:
    """The n newest fact transactions of every account (rank 1 = newest)."""
    f = fact.select("account_sk", "transaction_id", "transaction_timestamp", "amount", "transaction_type", "channel")
    ranked = top_n_per_key(f, ["account_sk"], [F.col("transaction_timestamp").desc_nulls_last(),
                                               F.col("transaction_id").desc()], n)
    acc = dim_accounts.select("account_sk", "account_id")
    return ranked.join(acc, "account_sk").select(
        "account_id", "transaction_id", "transaction_timestamp", "amount", "transaction_type", "channel", "rank")


def daily_volume(fact: DataFrame) -> DataFrame:
    return fact.groupBy("transaction_date", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(SUM).alias("total_amount"),
        F.count_distinct("account_sk").alias("accounts"))


def signed_amount(type_col: Column, amount: Column) -> Column:
    return (F.when(type_col.isin(list(K.MONEY_IN_TYPES)), amount)
            .when(type_col.isin(list(K.MONEY_OUT_TYPES)), -amount).otherwise(F.lit(0)))


def account_activity(fact: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Per-account counts, money in and out, net movement and first/last transaction times."""
    t = F.col("transaction_type")
    g = fact.groupBy("account_sk").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(t.isin(list(K.MONEY_IN_TYPES)), F.col("amount"))), F.lit(0)).cast(SUM).alias("money_in"),
        F.coalesce(F.sum(F.when(t.isin(list(K.MONEY_OUT_TYPES)), F.col("amount"))), F.lit(0)).cast(SUM).alias("money_out"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.max("transaction_timestamp").alias("last_timestamp"),
    )
    j = g.join(dim_accounts.select("account_sk", "account_id", "customer_id"), "account_sk")
    return j.select("account_id", "customer_id", "transactions", "money_in", "money_out",
                    (F.col("money_in") - F.col("money_out")).cast("decimal(29,2)").alias("net_amount"),
                    "first_timestamp", "last_timestamp")


def channel_mix_by_province(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per_cust = fact.groupBy("customer_sk", "channel").agg(F.count(F.lit(1)).alias("n"))
    j = per_cust.join(dim_customers.select("customer_sk", "province"), "customer_sk")
    g = j.groupBy("province", "channel").agg(F.sum("n").cast("long").alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy("province"))
    return g.select("province", "channel", "transactions", pct(F.col("transactions"), total).alias("pct_of_province"))


def merchant_category_spend(fact: DataFrame) -> DataFrame:
    d = fact.filter(F.col("transaction_type") == "DEBIT")
    g = d.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"), "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast(SUM).alias("total_amount"),
        F.count_distinct("account_sk").alias("accounts"))
    avg = F.round(F.col("total_amount") / F.col("transactions").cast("decimal(20,0)"), 2).cast("decimal(18,2)")
    return g.select("month", "merchant_category", "transactions", "total_amount", avg.alias("avg_amount"), "accounts")


def amount_percentiles_by_type(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of amounts per type (rank error about 1/accuracy), exact row counts."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = fact.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("transaction_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def customer_ages(customers: DataFrame, as_of: dt.date, method: str = "calendar") -> DataFrame:
    """Age and band of every customer: ``calendar`` years (wide profile) or 365.25-day ``contract`` years."""
    if method == "calendar":
        age = dates.age_calendar(F.col("dob"), as_of)
        return customers.select("customer_id", "dob", age.alias("age"), dates.age_band_calendar(age).alias("age_band"))
    age = dates.age_days(F.col("dob"), as_of)
    return customers.select("customer_id", "dob", age.alias("age"), dates.age_band_contract(age).alias("age_band"))


def tolerance_check(actual: DataFrame, expected: DataFrame, key: str, value: str, tol: float = 0.05) -> DataFrame:
    """Full outer comparison of grouped counts within a relative tolerance."""
    a = actual.select(F.col(key), F.col(value).cast("long").alias("actual"))
    e = expected.select(F.col(key), F.col(value).cast("long").alias("expected"))
    j = a.join(e, a[key].eqNullSafe(e[key]), "full_outer").select(
        F.coalesce(a[key], e[key]).alias(key), "actual", "expected")
    within = (F.col("actual").isNotNull() & F.col("expected").isNotNull()
              & (F.abs(F.col("actual") - F.col("expected")) <= F.lit(tol) * F.col("expected")))
    return j.withColumn("within", within)


def segment_activity(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer segment: customers, customers with transactions, transactions, money in and out.

    The fact is reduced to one row per customer before the dimension join, so the
    join and the final grouping see at most one row per customer.
    """
    t = F.col("transaction_type")
    per_customer = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(t.isin(list(K.MONEY_IN_TYPES)), F.col("amount"))).alias("money_in"),
        F.sum(F.when(t.isin(list(K.MONEY_OUT_TYPES)), F.col("amount"))).alias("money_out"),
    )
    cust = dim_customers.select("customer_sk", "segment")
    j = cust.join(per_customer, "customer_sk", "left")
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("n").alias("active_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("money_in"), F.lit(0)).cast(SUM).alias("money_in"),
        F.coalesce(F.sum("money_out"), F.lit(0)).cast(SUM).alias("money_out"),
    )
