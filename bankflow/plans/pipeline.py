"""One run of the batch pipeline over a set of feeds, as lazily built DataFrames.

``Pipeline`` wires the Silver and Gold plans together once, so every query of a
run shares the same definitions (and Spark can reuse identical exchanges within
one plan).  Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.operators.rules import RuleSet
from bankflow.operators.ranking import repeat_rows
from bankflow.plans import gold, silver
from bankflow.session import stored
from bankflow.sources.feeds import Feeds
from bankflow.sources.transactions import parse_lines

RUN_TS = dt.datetime(2026, 3, 20, 14, 30, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 3, 20)

# Columns of the annotated transaction lines that every per-line output carries.
LINE_COLUMNS = ["source_file", "line", "tid", "malformed"]


class Pipeline:
    def __init__(self, spark: SparkSession, feeds: Feeds, run_ts: dt.datetime = RUN_TS, as_of: dt.date = AS_OF,
                 rules: RuleSet | None = None, share_lines: bool = False,
                 customers: DataFrame | None = None, accounts: DataFrame | None = None,
                 lines: DataFrame | None = None):
        """``share_lines`` stores the annotated lines once (as Parquet in the shared checkpoint
        folder), for jobs that read them in several branches; otherwise each branch
        would parse the feed again.  ``customers``, ``accounts`` and ``lines`` are already
        cleaned customers and accounts and annotated lines (a stored Silver layer) used
        instead of deriving them from the raw feeds again."""
        self._lines = lines
        self._customers = customers
        self._accounts = accounts
        self.spark = spark
        self.feeds = feeds
        self.run_ts = run_ts
        self.as_of = as_of
        self._rules = rules
        self.share_lines = share_lines or lines is not None

    # ------------------------------------------------------------ rules
    @cached_property
    def rules(self) -> RuleSet:
        return self._rules or RuleSet.from_frame(self.feeds.rules)

    def _date_forms(self, feed: str, field: str):
        rule = self.rules.first(feed, "DATE_FORMAT", field)
        return rule.param_list("formats") if rule else None

    # ------------------------------------------------------------ Silver
    @cached_property
    def customers(self) -> DataFrame:
        if self._customers is not None:
            return self._customers
        return silver.clean_customers(self.feeds.customers, self.run_ts, self._date_forms(K.CUSTOMERS, "dob"))

    @cached_property
    def accounts(self) -> DataFrame:
        if self._accounts is not None:
            return self._accounts
        return silver.clean_accounts(
            self.feeds.accounts, self.run_ts, self._date_forms(K.ACCOUNTS, "open_date"), self._date_forms(K.ACCOUNTS, "last_activity_date"))

    @cached_property
    def link(self) -> DataFrame:
        return silver.account_customer_link(self.accounts, self.customers)

    @cached_property
    def profiled_lines(self) -> DataFrame:
        """Every transaction line parsed and typed where it is read, for profiles that only count values."""
        lines = self.feeds.transactions.withColumn("copies", F.lit(1).cast("long"))
        return silver.typed_transactions(parse_lines(lines, keep=("copies",)), self.rules)

    @cached_property
    def first_copies(self) -> DataFrame:
        """The surviving line of every transaction id, and the lines without an id."""
        return silver.parse_ranked(silver.first_copies(self.feeds.transactions, self.rules), self.rules)

    def _with_account(self, lines: DataFrame) -> DataFrame:
        """Lines with the key and the owner of their account; null if it is not in the account dimension."""
        dim = self.dim_accounts.select(
            F.col("account_id").alias("dim_account_id"), F.col("customer_id").alias("dim_customer_id")
        )
        return lines.join(dim, F.col("acct") == F.col("dim_account_id"), "left")

    def _annotate(self, lines: DataFrame, by_day: bool = False) -> DataFrame:
        """Ranked lines with their accounts, parsed and decided; with ``by_day``, tasks hold few days each."""
        joined = self._with_account(lines)
        joined = joined.withColumn("orphan", (F.col("acct") != "") & F.col("dim_account_id").isNull())
        if by_day:
            joined = joined.withColumn("day", F.to_date("time")).hint("rebalance", "day").drop("day")
        return silver.annotate_transactions(silver.parse_ranked(joined, self.rules), self.rules)

    @cached_property
    def _ranked_lines(self) -> DataFrame:
        return silver.rank_copies(silver.distinct_lines(self.feeds.transactions), self.rules)

    @cached_property
    def lines_by_day(self) -> DataFrame:
        """The annotated lines, dealt out by day for a table that is split by date."""
        if self.share_lines:
            return self.annotated_lines.hint("rebalance", "txn_date")
        return self._annotate(self._ranked_lines, by_day=True)

    def lines_to_store(self) -> DataFrame:
        """The annotated lines for a stored Silver layer, without what can be read from other tables:
        the text of kept lines, and the owners of accounts.  It writes small temporary tables."""
        ranked = silver.rank_where_read(self.feeds.transactions, self.dim_accounts, self.rules)
        return silver.without_raw_text(silver.annotate_transactions(silver.parse_ranked(ranked, self.rules), self.rules))

    @cached_property
    def annotated_lines(self) -> DataFrame:
        """Distinct lines with the account dimension attached and every rule decided."""
        if self._lines is not None:
            return self._lines
        annotated = self._annotate(self._ranked_lines)
        return stored(self.spark, annotated, "annotated-lines") if self.share_lines else annotated

    @cached_property
    def annotated_first_copies(self) -> DataFrame:
        """The annotated lines without later copies: from the stored lines if there are any, else in one shuffle by id."""
        if self.share_lines:
            return self.annotated_lines.filter(F.col("copy_rank").isNull() | (F.col("copy_rank") == 1))
        return self._annotate(silver.first_copies(self.feeds.transactions, self.rules))

    @cached_property
    def transactions(self) -> DataFrame:
        """clean_transactions: the survivor of every transaction id with its issues."""
        a = self.annotated_first_copies.filter(F.col("copy_rank") == 1)
        return a.select(
            F.col("tid").alias("transaction_id"),
            F.col("acct").alias("account_id"),
            F.col("txn_date").alias("transaction_date"),
            F.col("txn_ts").alias("transaction_timestamp"),
            F.col("type_code").alias("transaction_type"),
            F.col("category_code").alias("merchant_category"),
            "merchant_subcategory",
            "amount",
            "currency",
            F.col("channel_code").alias("channel"),
            F.col("province").alias("location_province"),
            "location_city",
            "latitude",
            "longitude",
            "device_id",
            "session_id",
            "retry_flag",
            "source_file",
            "issues",
        )

    @cached_property
    def rule_decisions(self) -> DataFrame:
        """dq_apply_rules: one row per raw line with its issues and decision."""
        return silver.expand_lines(self.annotated_lines, ["source_file", "tid"]).select(
            "source_file", F.col("tid").alias("transaction_id"), "issues", "kept", "reason", "dq_flag"
        )

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Annotated lines that reach the fact, one row per kept raw line."""
        copies_go = any(r.excludes for r in self.rules.select(K.TRANSACTIONS) if r.issue_code == "DUPLICATE_DEDUPED")
        a = self.annotated_first_copies if copies_go else self.annotated_lines
        unique = a.filter(F.col("kept") & (F.col("unique_copies") > 0)).withColumn("__n", F.col("unique_copies"))
        if copies_go:
            return repeat_rows(unique, "__n").drop("__n")
        dups = a.filter(F.col("dup_kept") & (F.col("dup_copies") > 0)).withColumn("__n", F.col("dup_copies"))
        dups = dups.withColumn("dq_flag", F.col("dup_flag"))
        return repeat_rows(unique.unionByName(dups), "__n").drop("__n")

    # ------------------------------------------------------------ Gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.as_of)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return gold.dim_accounts(self.accounts, self.customers)

    @cached_property
    def fact(self) -> DataFrame:
        kept = self.kept_lines
        # Stored lines may lack their accounts, which are looked up here, where rows are narrow.
        return gold.fact_transactions(kept if "dim_account_id" in kept.columns else self._with_account(kept), self.run_ts)
