"""Accounts that pay out large sums within a short time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankflow.plans.analytics import SUM
from bankflow.plans.statements import movements


def large_payouts(fact: DataFrame, dim_accounts: DataFrame, events: DataFrame, limit: Decimal = Decimal(25000), hours: int = 24) -> DataFrame:
    """Episodes in which an account's debits of the last ``hours`` reach ``limit``.

    A debit is a breach when it and the account's debits less than ``hours`` before it add
    up to the limit.  Breaches belong to one episode while each comes at most ``hours``
    after the one before.  Debits without a time take no part.

    Debits of one account at one moment are summed first.  Time is then cut into blocks of
    ``hours``, and each sum also goes to the next block, which looks back on it.  So no task
    holds an account's whole history, and the rows it sorts are bounded by the moments in two blocks.
    """
    span = hours * 3600 * 1_000_000
    debits = movements(fact, events).filter("transaction_type = 'DEBIT' AND transaction_timestamp IS NOT NULL")
    moments = debits.groupBy("account_sk", F.unix_micros("transaction_timestamp").alias("at")).agg(
        F.count(F.lit(1)).alias("debits"), F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM).alias("amount"))
    own = F.floor(F.col("at") / span)
    copied = moments.withColumn("block", F.explode(F.array(own, own + 1)))
    back = Window.partitionBy("account_sk", "block").orderBy("at").rangeBetween(1 - span, Window.currentRow)
    breaches = copied.withColumn("total", F.sum("amount").over(back)).filter((F.col("block") == own) & (F.col("total") >= F.lit(limit)))

    # Breaches in one block are less than a span apart, so only whole blocks have to be joined.
    blocks = breaches.groupBy("account_sk", "block").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("debits").alias("breaches"), F.max("total").alias("peak"))
    account = Window.partitionBy("account_sk").orderBy("block")
    opens = F.coalesce(F.col("first") - F.lag("last").over(account) > span, F.lit(True))
    episodes = blocks.withColumn("opens", opens).withColumn("episode", F.count_if("opens").over(account)).groupBy("account_sk", "episode").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("breaches").alias("breaches"), F.max("peak").cast(SUM).alias("peak_total"))
    return episodes.join(dim_accounts.select("account_sk", "account_id"), "account_sk").select(
        "account_id", "started_at", "ended_at", "breaches", "peak_total")
