"""Parsing transaction JSON lines with a declared nested schema.

One ``from_json`` pass per line, no inference.  ``amount`` and
``merchant_subcategory`` are declared as ``variant`` so that the token type
survives: a quoted amount is a STRING token, a numeric one a DECIMAL/BIGINT/DOUBLE
token, and an absent key differs from an explicit JSON null.  Every other field
is declared as a string, so a JSON number in a date or currency field arrives as
its digits (``1742601600``, ``710``).  Lines that are not a single JSON object are
kept and marked ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankflow.functions import money

_S = T.StringType()
CORRUPT = "_corrupt_record"

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", _S),
        T.StructField("account_id", _S),
        T.StructField("transaction_date", _S),
        T.StructField("transaction_time", _S),
        T.StructField("transaction_type", _S),
        T.StructField("merchant_category", _S),
        T.StructField("merchant_subcategory", T.VariantType()),
        T.StructField("amount", T.VariantType()),
        T.StructField("currency", _S),
        T.StructField("channel", _S),
        T.StructField(
            "location",
            T.StructType([T.StructField("province", _S), T.StructField("city", _S), T.StructField("coordinates", _S)]),
        ),
        T.StructField(
            "metadata",
            T.StructType(
                [T.StructField("device_id", _S), T.StructField("session_id", _S), T.StructField("retry_flag", T.BooleanType())]
            ),
        ),
        T.StructField(CORRUPT, _S),
    ]
)


def _is_object(line: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(line)).startswith("OBJECT"), F.lit(False))


def _malformed(line: Column, j: str) -> Column:
    """Whether a line parsed into ``j`` is not one JSON object; a type clash inside a valid object also sets the corrupt column."""
    return F.col(j).isNull() | (F.col(f"{j}.{CORRUPT}").isNotNull() & ~_is_object(line))


def parse_identity(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What tells the copies of a transaction apart, and its account: source_file, line, ``keep`` columns, malformed,
    transaction_id, account_id, date_raw, transaction_time.

    All other fields are skipped, so this costs less than :func:`parse_lines` and gives narrow rows.
    """
    fields = ["transaction_id", "account_id", "transaction_date", "transaction_time"]
    schema = T.StructType([*(TRANSACTION_SCHEMA[f] for f in fields), TRANSACTION_SCHEMA[CORRUPT]])
    parsed = lines.select("source_file", "line", *keep, F.from_json("line", schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}).alias("j"))
    malformed = _malformed(F.col("line"), "j")
    values = [F.when(~malformed, F.col(f"j.{f}")).alias("date_raw" if f == "transaction_date" else f) for f in fields]
    return parsed.select("source_file", "line", *keep, F.inline(F.array(F.struct(malformed.alias("malformed"), *values))))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse (source_file, line) rows into typed, untrimmed transaction fields.

    Output columns: source_file, line, malformed, transaction_id, account_id,
    date_raw, transaction_time, transaction_type, merchant_category,
    merchant_subcategory, subcategory_token, amount_token, currency_raw, channel,
    location_province, location_city, location_coordinates, device_id,
    session_id, retry_flag, plus any ``keep`` columns of the input.
    """
    j = F.from_json(F.col("line"), TRANSACTION_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    parsed = lines.select("source_file", "line", *keep, j.alias("j"))
    malformed = _malformed(F.col("line"), "j")
    ok = ~malformed

    def field(path: str) -> Column:
        return F.when(ok, F.col(f"j.{path}"))

    fields = F.struct(
        malformed.alias("malformed"),
        field("transaction_id").alias("transaction_id"),
        field("account_id").alias("account_id"),
        field("transaction_date").alias("date_raw"),
        field("transaction_time").alias("transaction_time"),
        field("transaction_type").alias("transaction_type"),
        field("merchant_category").alias("merchant_category"),
        F.try_variant_get(field("merchant_subcategory"), "$", "string").alias("merchant_subcategory"),
        field("merchant_subcategory").alias("subcategory_token"),
        field("amount").alias("amount_token"),
        field("currency").alias("currency_raw"),
        field("channel").alias("channel"),
        field("location.province").alias("location_province"),
        field("location.city").alias("location_city"),
        field("location.coordinates").alias("location_coordinates"),
        field("metadata.device_id").alias("device_id"),
        field("metadata.session_id").alias("session_id"),
        field("metadata.retry_flag").alias("retry_flag"),
    )
    # inline() turns the parsed fields into generator outputs.  The optimizer
    # then cannot copy the parse into filters it pushes towards the scan, so
    # each line is parsed exactly once whatever later steps filter on.
    return parsed.select("source_file", "line", *keep, F.inline(F.array(fields)))


def scan_view(parsed: DataFrame) -> DataFrame:
    """The landed view of parsed lines: amount converted and whether it was quoted."""
    tok = F.col("amount_token")
    quoted = F.when(money.token_is_string(tok), True).when(money.token_is_number(tok), False)
    return parsed.select(
        "source_file",
        "malformed",
        "transaction_id",
        "account_id",
        "date_raw",
        "transaction_time",
        "transaction_type",
        "merchant_category",
        "merchant_subcategory",
        money.money_from_token(tok).alias("amount"),
        quoted.alias("amount_quoted"),
        "currency_raw",
        "channel",
        "location_province",
        "location_city",
        "location_coordinates",
        "device_id",
        "session_id",
        "retry_flag",
    )
