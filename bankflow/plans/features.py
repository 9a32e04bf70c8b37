"""Point-in-time features of customers, for models of who will stop transacting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.plans.analytics import SUM


def customer_features(fact: DataFrame, dim_customers: DataFrame, cutoffs: Sequence[dt.date], look_back: int = 90, outcome: int = 30) -> DataFrame:
    """Activity of each customer in the ``look_back`` days before each cutoff, and whether none follows in ``outcome`` days from it on.

    A customer without a transaction before a cutoff has no row there.  Only ``went_quiet``
    depends on what happens from the cutoff on.  Transactions are first summed per customer,
    account, day and merchant category.  Only these sums move to their customer's task, where they
    are copied to the few cutoffs near them and counted.
    """
    money = {"money_in": K.MONEY_IN_TYPES, "money_out": K.MONEY_OUT_TYPES}
    days = fact.filter("transaction_date IS NOT NULL").groupBy("customer_sk", "account_sk", "transaction_date", "merchant_category").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("transaction_type").isin(list(types)), F.col("amount")).otherwise(0)).cast(SUM).alias(name) for name, types in money.items()])
    day = F.col("transaction_date")
    near = F.filter(F.array(*[F.lit(c) for c in cutoffs]).cast("array<date>"), lambda c: (day >= F.date_sub(c, look_back)) & (day < F.date_add(c, outcome)))
    rows = days.repartition("customer_sk").withColumn("cutoff", F.explode(near))
    before = day < F.col("cutoff")

    def past(column: str):
        return F.when(before, F.col(column))

    def distinct(column: str):
        return F.size(F.collect_set(past(column))).cast("long")

    features = rows.groupBy("cutoff", "customer_sk").agg(
        F.sum(past("n")).alias("transactions"), distinct("transaction_date").alias("active_days"),
        distinct("account_sk").alias("accounts_used"), distinct("merchant_category").alias("merchant_categories"),
        *[F.sum(past(name)).cast(SUM).alias(name) for name in money],
        F.max(past("transaction_date")).alias("latest"), F.bool_and(before).alias("went_quiet"))
    named = features.filter("transactions > 0").join(dim_customers.select("customer_sk", "customer_id"), "customer_sk")
    return named.select("cutoff", "customer_id", "transactions", "active_days", "accounts_used", "merchant_categories", *money,
                        F.date_diff("cutoff", "latest").alias("days_since_last"), "went_quiet")
