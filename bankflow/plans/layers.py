"""Layer builders: land Bronze, build Silver, publish Gold, and run all three in order.

Each stage writes its tables under an output root, replacing earlier content,
and returns one row per table written with its row count (counted from the
written table, so the figure is what a reader of the layer sees).  ``fmt`` is the
table format of every layer: any that the session can write and read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions.dates import timestamp_literal
from bankflow.plans import quality, wide
from bankflow.plans.acceptance import acceptance_checks
from bankflow.plans.pipeline import AS_OF, RUN_TS, Pipeline
from bankflow.session import packing, temporary_tables
from bankflow.sources import feeds as S
from bankflow.sources.transactions import parse_lines

BRONZE_TABLES = {K.CUSTOMERS: "customers", K.ACCOUNTS: "accounts", K.TRANSACTIONS: "transactions"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    w = df.write.format(fmt).mode("overwrite").options(**packing(fmt))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def _count_rows(spark: SparkSession, named_paths: dict[str, str], fmt: str) -> DataFrame:
    out = None
    for name, path in named_paths.items():
        part = read_table(spark, path, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ Bronze

def land_bronze(spark: SparkSession, feeds: S.Feeds, root: str, run_ts: dt.datetime = RUN_TS,
                fmt: str = "parquet") -> DataFrame:
    """Land the three feeds unchanged, every row stamped with the one run time.

    Returns (source, record_count, ingestion_timestamp) per landed table.
    """
    stamp = timestamp_literal(run_ts).alias("ingestion_timestamp")
    frames = {K.CUSTOMERS: feeds.customers, K.ACCOUNTS: feeds.accounts, K.TRANSACTIONS: feeds.transactions}
    paths = {}
    for source, df in frames.items():
        path = f"{root.rstrip('/')}/bronze/{BRONZE_TABLES[source]}"
        write_table(df.select("*", stamp), path, fmt)
        paths[source] = path
    out = None
    for source, path in paths.items():
        part = read_table(spark, path, fmt).agg(F.count(F.lit(1)).alias("record_count"),
                                                F.max("ingestion_timestamp").alias("ingestion_timestamp"))
        part = part.select(F.lit(source).alias("source"), "record_count", "ingestion_timestamp")
        out = part if out is None else out.unionByName(part)
    return out


def bronze_feeds(spark: SparkSession, root: str, rules: DataFrame, fmt: str = "parquet") -> S.Feeds:
    """Feeds read back from a Bronze layer."""
    base = f"{root.rstrip('/')}/bronze"
    cust = read_table(spark, f"{base}/customers", fmt).select(*K.CUSTOMER_FIELDS, "source_file")
    acct = read_table(spark, f"{base}/accounts", fmt).select(*K.ACCOUNT_FIELDS, "source_file")
    txn = read_table(spark, f"{base}/transactions", fmt).select("source_file", "line")
    return S.Feeds(customers=cust, accounts=acct, transactions=txn, rules=rules)


def land_delivered_files(spark: SparkSession, customers_path: str, accounts_path: str, transactions_path: str,
                         root: str, run_ts: dt.datetime = RUN_TS, fmt: str = "parquet") -> DataFrame:
    """Bronze from delivered files: headed CSV extracts and JSON-lines transaction files."""
    cust = S.read_customer_csv(spark, customers_path)
    acct = S.read_account_csv(spark, accounts_path)
    txn = S.read_lines(spark, transactions_path)
    empty_rules = spark.createDataFrame([], "rule_id string")
    return land_bronze(spark, S.Feeds(cust, acct, txn, empty_rules), root, run_ts, fmt)


# ------------------------------------------------------------------ Silver

SILVER_TABLES = ("customers", "accounts", "transactions", "account_customer_link", "quarantine")


def build_silver(spark: SparkSession, feeds: S.Feeds, root: str, run_ts: dt.datetime = RUN_TS,
                 fmt: str = "parquet") -> DataFrame:
    """Write the cleaned tables, the link table and the quarantine table (beside Bronze).

    ``silver/transaction_lines`` holds the typed values of every distinct transaction line
    with the rules' decision, and the text of those that are excluded.  The other
    transaction tables, and Gold, are read from it, so that each line is parsed in full once.
    """
    base = root.rstrip("/")
    paths = {t: f"{base}/{'bronze' if t == 'quarantine' else 'silver'}/{t}" for t in SILVER_TABLES}
    p = Pipeline(spark, feeds, run_ts=run_ts)
    write_table(p.customers, paths["customers"], fmt)
    write_table(p.accounts, paths["accounts"], fmt)
    clean = {t: read_table(spark, paths[t], fmt) for t in ("customers", "accounts")}
    decided = f"{base}/silver/transaction_lines"
    with temporary_tables(spark):
        write_table(Pipeline(spark, feeds, run_ts=run_ts, **clean).lines_to_store(), decided, fmt)
    p = Pipeline(spark, feeds, run_ts=run_ts, lines=read_table(spark, decided, fmt), **clean)
    write_table(p.transactions, paths["transactions"], fmt)
    write_table(p.link, paths["account_customer_link"], fmt)
    write_table(quality.quarantine(p, stored_feeds=True), paths["quarantine"], fmt)
    return _count_rows(spark, paths, fmt)


# ------------------------------------------------------------------ Gold

GOLD_TABLES = ("dim_customers", "dim_accounts", "fact_transactions")


def build_gold(spark: SparkSession, feeds: S.Feeds, root: str, run_ts: dt.datetime = RUN_TS,
               as_of: dt.date = AS_OF, started: float | None = None, fmt: str = "parquet",
               partition_fact_by: list[str] | None = None) -> DataFrame:
    """Write the contract star schema and the JSON data-quality report.

    The tables are built from the stored Silver customers, accounts and transaction
    lines, which must exist under ``root``.  ``partition_fact_by`` (such as
    ``["transaction_date"]``) lets readers of a few dates skip the fact's other files.
    """
    started = time.time() if started is None else started
    base = root.rstrip("/")
    customers, accounts, lines = (
        read_table(spark, f"{base}/silver/{t}", fmt) for t in ("customers", "accounts", "transaction_lines"))
    p = Pipeline(spark, feeds, run_ts=run_ts, as_of=as_of, customers=customers, accounts=accounts, lines=lines)
    paths = {name: f"{base}/gold/{name}" for name in GOLD_TABLES}
    write_table(p.dim_customers, paths["dim_customers"], fmt)
    write_table(p.dim_accounts, paths["dim_accounts"], fmt)
    write_table(p.fact, paths["fact_transactions"], fmt, partition_fact_by)
    quality.write_json_document(quality.report_document(p, started), f"{base}/gold/dq_report")
    return _count_rows(spark, paths, fmt)


def check_gold(spark: SparkSession, root: str, balances: DataFrame, recent: DataFrame, fmt: str = "parquet") -> DataFrame:
    """The acceptance checks over the published Gold tables and report, and the stream's state tables."""
    base = f"{root.rstrip('/')}/gold"
    customers, accounts, fact = (read_table(spark, f"{base}/{t}", fmt) for t in GOLD_TABLES)
    return acceptance_checks(customers, accounts, fact, spark.read.json(f"{base}/dq_report"), balances, recent)


WIDE_SILVER_TABLES = ("customers", "accounts", "account_customer_link", "transactions")


def build_silver_wide(spark: SparkSession, feeds: S.Feeds, root: str, run_ts: dt.datetime = RUN_TS, fmt: str = "parquet") -> DataFrame:
    """Replace the wide profile's Silver tables: typed customers, accounts, their link, and all
    transactions with validity checks and owning customer."""
    paths = {name: f"{root.rstrip('/')}/silver/{name}" for name in WIDE_SILVER_TABLES}
    stamp = timestamp_literal(run_ts).alias("ingestion_timestamp")
    write_table(wide.customers_wide(feeds.customers).select("*", stamp), paths["customers"], fmt)
    write_table(wide.accounts_wide(feeds.accounts).select("*", stamp), paths["accounts"], fmt)
    customers, accounts = (read_table(spark, paths[t], fmt) for t in ("customers", "accounts"))
    write_table(wide.link_wide(accounts, customers), paths["account_customer_link"], fmt)
    link = read_table(spark, paths["account_customer_link"], fmt)
    rows = wide.transactions_wide(parse_lines(S.non_blank(feeds.transactions)))
    at = rows.columns.index(wide.CHECKS[0])
    columns = [*rows.columns[:at], "ingestion_timestamp", *rows.columns[at:], "customer_id"]
    write_table(rows.join(link, "account_id", "left").select("*", stamp).select(columns), paths["transactions"], fmt)
    return _count_rows(spark, paths, fmt)


def publish_gold_wide(spark: SparkSession, root: str, as_of: dt.date = AS_OF, fmt: str = "parquet",
                      partition_fact_by: list[str] | None = None) -> DataFrame:
    """Write the wide star schema and the count report from the wide Silver tables under ``root``."""
    base = root.rstrip("/")
    customers, accounts, _, transactions = (read_table(spark, f"{base}/silver/{t}", fmt) for t in WIDE_SILVER_TABLES)
    paths = {name: f"{base}/gold/{name}" for name in GOLD_TABLES}
    write_table(wide.publish_customers(spark, customers, as_of), paths["dim_customers"], fmt)
    write_table(wide.publish_accounts(spark, accounts), paths["dim_accounts"], fmt)
    dc, da = read_table(spark, paths["dim_customers"], fmt), read_table(spark, paths["dim_accounts"], fmt)
    write_table(wide.publish_transactions(transactions, da, dc), paths["fact_transactions"], fmt, partition_fact_by)
    counts = wide.count_report(transactions)
    quality.write_json_document(counts.select(F.struct("total_count", "valid_count", "invalid_count").alias("transactions")),
                                f"{base}/gold/dq_report")
    return _count_rows(spark, paths, fmt)


def build_gold_wide(spark: SparkSession, feeds: S.Feeds, root: str, as_of: dt.date = AS_OF, fmt: str = "parquet",
                    partition_fact_by: list[str] | None = None) -> DataFrame:
    """Write the wide Silver tables, then the wide star schema and count report from them."""
    build_silver_wide(spark, feeds, root, fmt=fmt)
    return publish_gold_wide(spark, root, as_of, fmt, partition_fact_by)


# ------------------------------------------------------------------ whole run

def medallion_run(spark: SparkSession, customers_path: str, accounts_path: str, transactions_path: str,
                  rules: DataFrame, root: str, profile: str = "contract", run_ts: dt.datetime = RUN_TS,
                  as_of: dt.date = AS_OF, fmt: str = "parquet",
                  partition_fact_by: list[str] | None = None) -> DataFrame:
    """Run Bronze, Silver and Gold once each, in order; a failing stage stops the run.

    Returns (layer, table_name, row_count) for every table written.
    """
    if profile not in ("contract", "wide"):
        raise ValueError(f"unknown profile {profile!r}")
    started = time.time()
    bronze = land_delivered_files(spark, customers_path, accounts_path, transactions_path, root, run_ts, fmt)
    bronze = bronze.select(F.lit("bronze").alias("layer"), F.col("source").alias("table_name"),
                           F.col("record_count").alias("row_count"))
    bronze = spark.createDataFrame(bronze.collect(), bronze.schema)
    feeds = bronze_feeds(spark, root, rules, fmt)
    silver = (build_silver_wide if profile == "wide" else build_silver)(spark, feeds, root, run_ts, fmt)
    silver = spark.createDataFrame(silver.collect(), silver.schema)
    if profile == "wide":
        gold = publish_gold_wide(spark, root, as_of, fmt, partition_fact_by)
    else:
        gold = build_gold(spark, feeds, root, run_ts, as_of, started, fmt, partition_fact_by)
    gold = spark.createDataFrame(gold.collect(), gold.schema)
    return (bronze.unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")))
