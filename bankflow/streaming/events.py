"""Micro-batch logic of the stream, usable on a whole table as one batch.

The same functions run inside ``foreachBatch`` and on the full stream table, so
the batch form of every stream output is exactly what the stream produces; the
final state does not depend on how files are grouped into micro-batches because
it is built from a sum, a max and a top-N ordered by event time and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import codes, dates, money, text
from bankflow.operators.dedupe import keep_least
from bankflow.operators.ranking import top_n_per_key
from bankflow.plans.analytics import signed_amount
from bankflow.sources.transactions import parse_lines

EVENT_COLUMNS = ["transaction_id", "account_id", "transaction_timestamp", "amount", "transaction_type", "channel",
                 "source_file"]
RECENT_LIMIT = 50


def acceptable_events(lines: DataFrame) -> DataFrame:
    """Repaired events of the lines that pass every stream check (any copies kept).

    Keeps ``arrived_at`` when the input has it.
    """
    keep = tuple(c for c in ("arrived_at",) if c in lines.columns)
    p = parse_lines(lines, keep=keep)
    d = dates.parse_date(F.col("date_raw"))
    ev = p.select(
        "source_file", "line", *keep, "malformed",
        text.trimmed_key(F.col("transaction_id")).alias("transaction_id"),
        text.trimmed_key(F.col("account_id")).alias("account_id"),
        dates.combine_timestamp(d, F.col("transaction_time")).alias("transaction_timestamp"),
        money.money_from_token(F.col("amount_token")).alias("amount"),
        text.normalize_code(F.col("transaction_type")).alias("transaction_type"),
        text.normalize_code(F.col("channel")).alias("channel"),
        codes.currency(F.col("currency_raw")).alias("currency"),
    )
    types = list(K.DOMAINS[(K.TRANSACTIONS, "transaction_type")])
    channels = list(K.DOMAINS[(K.TRANSACTIONS, "channel")])
    ok = (
        ~F.col("malformed") & F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull()
        & F.col("amount").isNotNull() & F.col("transaction_type").isin(types)
        & F.col("transaction_timestamp").isNotNull() & (F.col("currency") == K.CURRENCY)
        & (F.col("channel").isNull() | F.col("channel").isin(channels))
    )
    return ev.filter(ok)


def first_arrivals(events: DataFrame) -> DataFrame:
    """One event per id: first file in name order, then earliest time, then smallest line."""
    extra = [c for c in ("arrived_at",) if c in events.columns]
    return keep_least(events, "transaction_id", ["source_file", "transaction_timestamp", "line"],
                      [c for c in EVENT_COLUMNS if c != "transaction_id"] + extra)


def clean_events(lines: DataFrame) -> DataFrame:
    """stream_clean: acceptable events, each id once."""
    return first_arrivals(acceptable_events(lines))


def known_account_events(events: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Events whose account is in the batch account dimension."""
    return events.join(dim_accounts.select("account_id"), "account_id", "left_semi")


def balance_deltas(events: DataFrame) -> DataFrame:
    """Per account: signed movement and latest event time of a set of accepted events."""
    return events.groupBy("account_id").agg(
        F.sum(signed_amount(F.col("transaction_type"), F.col("amount"))).alias("delta"),
        F.max("transaction_timestamp").alias("last_ts"),
    )


def apply_balances(previous: DataFrame | None, deltas: DataFrame, dim_accounts: DataFrame, now: Column) -> DataFrame:
    """Upsert touched accounts into the balance table; untouched rows keep their updated_at.

    A touched account starts from its previous balance, or from the batch
    dimension's opening balance (0 when null) the first time it is seen.
    """
    opening = dim_accounts.select("account_id", F.coalesce("current_balance", F.lit(0)).cast(money.MONEY).alias("opening"))
    touched = deltas.join(opening, "account_id", "left")
    if previous is not None:
        prev = previous.select("account_id", F.col("current_balance").alias("prev_balance"),
                               F.col("last_transaction_timestamp").alias("prev_ts"))
        touched = touched.join(prev, "account_id", "left")
    else:
        touched = touched.withColumn("prev_balance", F.lit(None).cast(money.MONEY)).withColumn(
            "prev_ts", F.lit(None).cast("timestamp"))
    start = F.coalesce(F.col("prev_balance"), F.col("opening"), F.lit(0).cast(money.MONEY))
    updates = touched.select(
        "account_id",
        (start + F.col("delta")).cast(money.MONEY).alias("current_balance"),
        F.greatest(F.col("prev_ts"), F.col("last_ts")).alias("last_transaction_timestamp"),
        now.alias("updated_at"),
    )
    if previous is None:
        return updates
    kept = previous.join(deltas.select("account_id"), "account_id", "left_anti")
    return kept.unionByName(updates)


def apply_recent(previous: DataFrame | None, events: DataFrame, now: Column, n: int = RECENT_LIMIT) -> DataFrame:
    """Upsert events on (account_id, transaction_id) and keep the n newest per account."""
    new = events.select("account_id", "transaction_id", "transaction_timestamp", "amount", "transaction_type",
                        "channel", now.alias("updated_at"))
    if previous is not None:
        prev = previous.join(new.select("account_id", "transaction_id"), ["account_id", "transaction_id"], "left_anti")
        new = prev.unionByName(new)
    ranked = top_n_per_key(new, ["account_id"], [F.col("transaction_timestamp").desc(), F.col("transaction_id").desc()],
                           n, "__rank")
    return ranked.drop("__rank")


def latency_bands(events: DataFrame) -> DataFrame:
    """Events per delay band, delay = file arrival minus event time, in whole seconds."""
    lat = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("transaction_timestamp"))
    band = F.when(lat <= 300, "<=300").when(lat <= 600, "301-600").otherwise(">600")
    counts = events.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("events"))
    all_bands = events.sparkSession.createDataFrame([("<=300",), ("301-600",), (">600",)], "band string")
    return all_bands.join(counts, "band", "left").select("band", F.coalesce("events", F.lit(0)).cast("long").alias("events"))


def late_events(events: DataFrame) -> DataFrame:
    """Events older than an event of the same account already taken from an earlier file."""
    per_file = events.groupBy("account_id", "source_file").agg(F.max("transaction_timestamp").alias("file_max"))
    w = Window.partitionBy("account_id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_file.withColumn("earlier_max", F.max("file_max").over(w)).select("account_id", "source_file",
                                                                                    "earlier_max")
    j = events.join(earlier, ["account_id", "source_file"])
    late = j.filter(F.col("earlier_max") > F.col("transaction_timestamp"))
    return late.select("transaction_id", "account_id", "transaction_timestamp", "source_file",
                       (F.unix_seconds("earlier_max") - F.unix_seconds("transaction_timestamp")).alias("behind_seconds"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per stream file: arrival time, non-blank lines and malformed lines; a file of blank lines has none."""
    p = parse_lines(lines, keep=("arrived_at",)).withColumn("filled", F.col("line").rlike(r"\S"))
    return p.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count_if("filled").alias("events"),
        F.count_if(F.col("malformed") & F.col("filled")).alias("malformed"))
