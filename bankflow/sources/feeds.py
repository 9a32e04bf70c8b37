"""Reading the delivered feeds.

Customer and account extracts are headed CSV files read with a declared
all-string schema (no inference pass, nothing repaired).  Transaction and stream
files are JSON lines; they are read as text so that the raw line survives for
quarantine and for telling a quoted amount from a numeric one, and parsed with a
declared schema by :mod:`bankflow.sources.transactions`.

Every reader adds ``source_file``, the delivered file's name, which orders the
deliveries.  A delivered file may also be a folder ``source_file=name`` of part
files, as Spark writes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow import constants as K


def _string_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


CUSTOMER_SCHEMA = _string_schema(K.CUSTOMER_FIELDS)
ACCOUNT_SCHEMA = _string_schema(K.ACCOUNT_FIELDS)

# Options that keep CSV values exactly as delivered: surrounding spaces and tabs
# survive both writing and reading, and a quote inside quotes is written twice.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "mode": "PERMISSIVE",
}


def delivered_file(files: DataFrame) -> Column:
    """The delivered file's name: that of its ``source_file=`` folder if there is one, else the file's own."""
    return F.col("source_file" if "source_file" in files.columns else "_metadata.file_name")


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of headed CSV files as strings, plus the file each came from; empty fields are null."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    cols = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) for f in schema.fields]
    return df.select(*cols, delivered_file(df).alias("source_file"))


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_feed(spark, path, CUSTOMER_SCHEMA)


def read_account_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_feed(spark, path, ACCOUNT_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines of JSON-lines files as (source_file, line)."""
    df = spark.read.text(path)
    return non_blank(df.select(delivered_file(df).alias("source_file"), F.col("value").alias("line")))


def non_blank(lines: DataFrame) -> DataFrame:
    """Blank lines are not records."""
    return lines.filter(~F.col("line").rlike(r"^\s*$"))


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of one run as DataFrames.

    ``customers`` and ``accounts`` carry the CSV columns as strings plus
    ``source_file``; ``transactions`` and ``stream`` carry ``source_file`` and
    ``line`` (``stream`` also ``arrived_at``); ``rules`` is the data-quality rule set.
    """

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    rules: DataFrame
    stream: DataFrame | None = None


FEED_TABLES = {
    "customers": "cust_feed",
    "accounts": "acct_feed",
    "transactions": "txn_feed",
    "stream": "stream_feed",
    "rules": "dq_rules",
}


def delivered_lines(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """All lines of a JSON feed, blank ones too, with ``copies``: 1 for a record, 0 for a blank line.

    Reports on files use them, since a file of blank lines was delivered as well.
    """
    lines = spark.read.parquet(f"{folder.rstrip('/')}/{FEED_TABLES[feed]}.parquet")
    return lines.withColumn("copies", F.when(F.col("line").rlike(r"^\s*$"), 0).otherwise(1).cast("long"))


def load_feed_tables(spark: SparkSession, folder: str) -> Feeds:
    """Feeds already landed as Parquet tables ``cust_feed``, ``acct_feed``, ``txn_feed``,
    ``stream_feed`` and ``dq_rules`` under one folder."""
    base = folder.rstrip("/")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}.parquet")

    txn = non_blank(table(FEED_TABLES["transactions"]).select("source_file", "line"))
    stream = non_blank(table(FEED_TABLES["stream"]).select("source_file", "arrived_at", "line"))
    return Feeds(
        customers=table(FEED_TABLES["customers"]).select(*K.CUSTOMER_FIELDS, "source_file"),
        accounts=table(FEED_TABLES["accounts"]).select(*K.ACCOUNT_FIELDS, "source_file"),
        transactions=txn,
        rules=table(FEED_TABLES["rules"]),
        stream=stream,
    )
