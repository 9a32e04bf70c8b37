"""Balances over time, from the published fact and the live stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions.keys import hash_key
from bankflow.plans.analytics import SUM, signed_amount
from bankflow.session import stored

COLUMNS = ["transaction_id", "transaction_timestamp", "transaction_type", "amount"]


def _zero(kind: str = SUM) -> Column:
    return F.lit(0).cast(kind)


def movements(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Batch and stream transactions together, by account key; an id in both counts once, as the fact has it."""
    batch = fact.select("account_sk", *COLUMNS, F.lit("batch").alias("source"))
    live = events.join(fact.select("transaction_id"), "transaction_id", "left_anti")
    return batch.unionByName(live.select(hash_key(F.col("account_id")).alias("account_sk"), *COLUMNS, F.lit("stream").alias("source")))


def account_statement(spark: SparkSession, fact: DataFrame, dim_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Every transaction of every account in time order with the balance after it.

    ``current_balance`` of an account includes its fact rows but no stream events.

    One account can hold a large part of all transactions, so no window spans an account's
    rows.  They are cut into hours: movements are summed per account and hour,
    balances at the start of each hour follow from these sums, and only the rows
    of one hour are sorted together.
    """
    # Rows without a time come first.
    hour = F.coalesce(F.floor(F.unix_seconds("transaction_timestamp") / 3600), F.lit(-(1 << 40))).cast("long")
    moved = signed_amount(F.col("transaction_type"), F.col("amount"))
    rows = stored(spark, movements(fact, events).withColumn("hour", hour).withColumn("moved", moved), "statement-rows")

    hours = rows.groupBy("account_sk", "hour").agg(
        F.sum("moved").cast(SUM).alias("moved"), F.sum(F.when(F.col("source") == "batch", F.col("moved"))).cast(SUM).alias("in_balance"))
    account = Window.partitionBy("account_sk")
    earlier = account.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    since_opening = F.coalesce(F.sum("moved").over(earlier), _zero()) - F.coalesce(F.sum("in_balance").over(account), _zero())
    hours = hours.select("account_sk", "hour", since_opening.cast(SUM).alias("since_opening"))
    accounts = dim_accounts.select("account_sk", "account_id", F.coalesce("current_balance", _zero()).alias("current_balance"))
    hours = hours.join(accounts, "account_sk").select("account_sk", "hour", "account_id", (F.col("current_balance") + F.col("since_opening")).alias("start"))

    within = Window.partitionBy("account_sk", "hour").orderBy(F.col("transaction_timestamp").asc_nulls_first(), "transaction_id")
    after = F.col("start") + F.sum("moved").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(hours, ["account_sk", "hour"]).select("account_id", *COLUMNS, "source", after.cast(SUM).alias("balance_after"))


def balance_drift(balances: DataFrame, dim_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Stored stream balance minus opening balance and net movement, per account with a balance or an event.

    After a complete run every drift is 0.  An account whose stored balance is missing has a null drift.
    """
    moved = events.groupBy("account_id").agg(F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).cast(SUM).alias("net_movement"))
    kept = balances.select("account_id", F.col("current_balance").alias("stream_balance"))
    opening = dim_accounts.select("account_id", F.col("current_balance").alias("opening_balance"))
    rows = kept.join(moved, "account_id", "full_outer").join(opening, "account_id", "left")
    rows = rows.withColumn("opening_balance", F.coalesce("opening_balance", _zero("decimal(18,2)")))
    rows = rows.withColumn("net_movement", F.coalesce("net_movement", _zero()))
    drift = F.col("stream_balance") - F.col("opening_balance") - F.col("net_movement")
    return rows.select("account_id", "opening_balance", "net_movement", "stream_balance", drift.cast(SUM).alias("drift"))


def monthly_balances(fact: DataFrame, dim_accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Balances and movements of every account in each month from ``first`` to ``last``, also in months without transactions.

    Balances are those at the end of a day, counted back from ``current_balance``.  Rows
    without a date move none.  Transactions are summed per account and day before
    anything else, so a busy account has at most one row per day in the windows.
    """
    in_type, out_type = (F.col("transaction_type").isin(list(types)) for types in (K.MONEY_IN_TYPES, K.MONEY_OUT_TYPES))
    first, last = F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month")
    days = fact.filter(F.col("transaction_date") >= first).groupBy("account_sk", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.when(in_type, F.col("amount")).otherwise(0)).cast(SUM).alias("money_in"),
        F.sum(F.when(out_type, F.col("amount")).otherwise(0)).cast(SUM).alias("money_out"))
    # All that comes later than the last month counts as one more month.
    month = F.least(F.trunc("transaction_date", "month"), F.add_months(last, 1))
    days = days.withColumn("month", month).withColumn("net", (F.col("money_in") - F.col("money_out")).cast(SUM))
    onwards = Window.partitionBy("account_sk", "month").orderBy(F.desc("transaction_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.dayofmonth("transaction_date")
    moved = days.withColumn("onwards", F.sum("net").over(onwards)).groupBy("account_sk", "month").agg(
        *[F.sum(c).alias(c) for c in ("transactions", "money_in", "money_out", "net")],
        # A movement is missing from the balance of each earlier day of its month.
        F.sum(F.col("net") * (day - 1)).alias("missing"), F.max(F.when(day > 1, F.col("onwards"))).alias("most_missing"))

    months = F.explode(F.sequence(first, F.add_months(last, 1), F.expr("interval 1 month"))).alias("month")
    rows = dim_accounts.select("account_sk", "account_id", F.coalesce("current_balance", _zero()).alias("balance"), months)
    rows = rows.join(moved, ["account_sk", "month"], "left").fillna(0, ["transactions", "money_in", "money_out", "net", "missing", "most_missing"])
    later = Window.partitionBy("account_sk").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    closing = (F.col("balance") - F.coalesce(F.sum("net").over(later), _zero())).cast(SUM)
    rows = rows.withColumn("closing", closing).filter(F.col("month") <= last)
    average = F.col("closing") - F.col("missing") / F.dayofmonth(F.last_day("month"))
    return rows.select(
        "account_id", "month", "transactions", F.col("money_in").cast(SUM).alias("money_in"), F.col("money_out").cast(SUM).alias("money_out"),
        (F.col("closing") - F.col("net")).cast(SUM).alias("opening_balance"), F.col("closing").alias("closing_balance"),
        F.round(average, 2).cast(SUM).alias("average_balance"),
        (F.col("closing") - F.greatest("most_missing", _zero())).cast(SUM).alias("lowest_balance"))
