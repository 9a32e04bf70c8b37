"""Value profiles of the raw feeds: every raw spelling with its repaired form and count.

Each profile unions the relevant raw columns into one long (feed, field,
raw_value, weight) table, aggregates to distinct values first (a partial
aggregate, so repeated spellings collapse before the shuffle), and applies the
repair expression once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import codes, dates, money, text
from bankflow.functions.keys import hash_key


def _long(parts: list[tuple[str, str, DataFrame, str, str | None]]) -> DataFrame:
    """(feed, field, raw_value, weight) rows from (feed, field, frame, column, weight column) parts.

    Parts that share a frame are unpivoted from one pass over it, so a feed
    (and the parse of its lines) is read once however many of its columns are
    profiled.
    """
    groups: dict[int, list] = {}
    for part in parts:
        groups.setdefault(id(part[2]), []).append(part)
    frames = []
    for group in groups.values():
        feed, _, df, _, weight = group[0]
        w = F.col(weight) if weight else F.lit(1)
        cols = {field: F.col(col).cast("string") for _, field, _, col, _ in group}
        wide = df.select(F.lit(feed).alias("feed"), w.cast("long").alias("weight"),
                         *[c.alias(f"v_{field}") for field, c in cols.items()])
        long = wide.unpivot(["feed", "weight"], [f"v_{field}" for field in cols], "field", "raw_value")
        frames.append(long.withColumn("field", F.substr(F.col("field"), F.lit(3))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("raw_value").isNotNull()).select("feed", "field", "raw_value", "weight")


def _counted(long: DataFrame, keys=("feed", "field", "raw_value")) -> DataFrame:
    return long.groupBy(*keys).agg(F.sum("weight").alias("records"))


def well_formed(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("malformed"))


def date_values(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw date values of the three feeds with their counts (lines weighted by copies)."""
    return _counted(_long([
        (K.CUSTOMERS, "dob", customers, "dob", None),
        (K.ACCOUNTS, "open_date", accounts, "open_date", None),
        (K.ACCOUNTS, "last_activity_date", accounts, "last_activity_date", None),
        (K.TRANSACTIONS, "transaction_date", well_formed(lines), "date_raw", "copies"),
    ]))


def normalize_dates(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    v = date_values(customers, accounts, lines)
    raw = F.col("raw_value")
    return v.select("feed", "field", "raw_value", dates.parse_date(raw).alias("parsed_date"),
                    dates.date_form(raw).alias("form"), "records")


def date_format_counts(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-ISO date values by feed, field and form."""
    v = normalize_dates(customers, accounts, lines).filter(F.col("form") != dates.ISO)
    return v.groupBy("feed", "field", "form").agg(F.sum("records").alias("records"))


def cast_money(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome counts and totals of converting amounts and balances to decimal(18,2)."""
    wl = well_formed(lines)
    tok = F.col("amount_token")
    txn = wl.select(
        F.lit(K.TRANSACTIONS).alias("feed"), F.lit("amount").alias("field"),
        money.token_outcome(tok).alias("outcome"), money.money_from_token(tok).alias("value"),
        F.col("copies").alias("weight"),
    )
    acct = None
    for field in ("current_balance", "credit_limit"):
        part = accounts.select(
            F.lit(K.ACCOUNTS).alias("feed"), F.lit(field).alias("field"),
            money.text_outcome(F.col(field)).alias("outcome"), money.money_from_text(F.col(field)).alias("value"),
            F.lit(1).cast("long").alias("weight"),
        )
        acct = part if acct is None else acct.unionByName(part)
    allv = txn.unionByName(acct).filter(F.col("outcome").isNotNull())
    total = F.sum(F.col("value") * F.col("weight")).cast("decimal(28,2)")
    out = allv.groupBy("feed", "field", "outcome").agg(F.sum("weight").alias("records"), total.alias("total"))
    return out.withColumn("total", F.when(F.col("outcome") != money.TEXT_FAILED, F.col("total")).cast("decimal(28,2)"))


def cast_integer(customers: DataFrame) -> DataFrame:
    v = customers.filter(F.col("risk_score").isNotNull()).groupBy(F.col("risk_score").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("records"))
    return v.select("raw_value", money.integer_from_text(F.col("raw_value")).alias("risk_score"), "records")


def combine_timestamps(parsed_lines: DataFrame) -> DataFrame:
    """Per raw line with an id: trimmed id, parsed date, time text and combined UTC timestamp."""
    df = well_formed(parsed_lines).filter(F.col("transaction_id").isNotNull())
    d = dates.parse_date(F.col("date_raw"))
    return df.select(
        F.trim("transaction_id").alias("transaction_id"),
        d.alias("transaction_date"),
        "transaction_time",
        dates.combine_timestamp(d, F.col("transaction_time")).alias("transaction_timestamp"),
    )


def _code_parts(customers: DataFrame, accounts: DataFrame, lines: DataFrame):
    wl = well_formed(lines)  # one frame object for both transaction fields
    parts = []
    for (feed, field) in K.DOMAINS:
        if feed == K.CUSTOMERS:
            parts.append((feed, field, customers, field, None))
        elif feed == K.ACCOUNTS:
            parts.append((feed, field, accounts, field, None))
        else:
            parts.append((feed, field, wl, field, "copies"))
    return parts


def _allowed(feed_col, field_col, code_col):
    cond = F.lit(False)
    for (feed, field), values in K.DOMAINS.items():
        cond = F.when((feed_col == feed) & (field_col == field), code_col.isin(list(values))).otherwise(cond)
    return cond


def normalize_codes(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    v = _counted(_long(_code_parts(customers, accounts, lines)))
    code = text.normalize_code(F.col("raw_value"))
    return v.select("feed", "field", "raw_value", code.alias("code"),
                    _allowed(F.col("feed"), F.col("field"), code).alias("allowed"), "records")


def domain_violations(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Codes outside their field's domain even after trimming and upper-casing."""
    v = normalize_codes(customers, accounts, lines).filter(~F.col("allowed"))
    return v.groupBy("feed", "field", "code").agg(F.sum("records").alias("records"))


def split_coordinates(lines: DataFrame) -> DataFrame:
    v = _counted(_long([(K.TRANSACTIONS, "coordinates", well_formed(lines), "location_coordinates", "copies")]))
    raw = F.col("raw_value")
    return v.select("raw_value", codes.latitude(raw).alias("latitude"), codes.longitude(raw).alias("longitude"),
                    "records")


def normalize_currency(lines: DataFrame, stream_lines: DataFrame) -> DataFrame:
    v = _counted(_long([
        (K.TRANSACTIONS, "currency", well_formed(lines), "currency_raw", "copies"),
        (K.STREAM, "currency", well_formed(stream_lines), "currency_raw", None),
    ]), keys=("feed", "raw_value"))
    ccy = codes.currency(F.col("raw_value"))
    variant = ccy.isNotNull() & (F.col("raw_value") != K.CURRENCY)
    return v.select("feed", "raw_value", ccy.alias("currency"), F.coalesce(variant, F.lit(False)).alias("variant"),
                    "records")


def normalize_province(customers: DataFrame, lines: DataFrame) -> DataFrame:
    v = _counted(_long([
        (K.CUSTOMERS, "province", customers, "province", None),
        (K.TRANSACTIONS, "province", well_formed(lines), "location_province", "copies"),
    ]), keys=("feed", "raw_value"))
    return v.select("feed", "raw_value", codes.province(F.col("raw_value")).alias("province"), "records")


def normalize_mobile_numbers(accounts: DataFrame) -> DataFrame:
    v = accounts.filter(F.col("mobile_number").isNotNull()).groupBy(F.col("mobile_number").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("records"))
    return v.select("raw_value", text.strip_whitespace(F.col("raw_value")).alias("mobile_number"), "records")


def surrogate_key_hash(customers: DataFrame, accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Hash surrogate key of every distinct trimmed, non-empty natural key."""
    parts = [
        customers.select(F.lit("customer").alias("entity"), F.trim("customer_id").alias("natural_key")),
        accounts.select(F.lit("account").alias("entity"), F.trim("account_id").alias("natural_key")),
        well_formed(lines).select(F.lit("transaction").alias("entity"), F.trim("transaction_id").alias("natural_key")),
    ]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    keys = keys.filter(F.col("natural_key").isNotNull() & (F.col("natural_key") != "")).distinct()
    return keys.select("entity", "natural_key", hash_key(F.col("natural_key")).alias("sk"))


def delivery_date(source_file: Column) -> Column:
    """The first yyyyMMdd group in a delivered file's name, as a date."""
    return F.try_to_date(F.regexp_extract(source_file, r"(?<![0-9])([0-9]{8})(?![0-9])", 1), "yyyyMMdd")


def feed_file_manifest(customers: DataFrame, accounts: DataFrame, lines: DataFrame, stream_lines: DataFrame) -> DataFrame:
    """Per delivered file: records, malformed lines, distinct keys and delivery date."""

    def csv_part(df: DataFrame, feed: str, key: str) -> DataFrame:
        k = F.trim(key)
        return df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("records"), F.lit(0).cast("long").alias("malformed"),
            F.count_distinct(F.when(k != "", k)).alias("distinct_keys"),
        ).withColumn("feed", F.lit(feed))

    def json_part(df: DataFrame, feed: str, weight) -> DataFrame:
        k = F.trim("transaction_id")
        return df.groupBy("source_file").agg(
            F.sum(weight).cast("long").alias("records"),
            F.sum(F.when(F.col("malformed"), weight).otherwise(0)).cast("long").alias("malformed"),
            F.count_distinct(F.when(~F.col("malformed") & (k != ""), k)).alias("distinct_keys"),
        ).withColumn("feed", F.lit(feed))

    out = (csv_part(customers, K.CUSTOMERS, "customer_id")
           .unionByName(csv_part(accounts, K.ACCOUNTS, "account_id"))
           .unionByName(json_part(lines, K.TRANSACTIONS, F.col("copies")))
           .unionByName(json_part(stream_lines, K.STREAM, F.col("copies"))))
    return out.select("feed", "source_file", "records", "malformed", "distinct_keys",
                      delivery_date(F.col("source_file")).alias("delivery_date"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Per transaction file: lines, lines with the merchant_subcategory key, non-null values, format."""
    tok = F.col("subcategory_token")
    w = F.col("copies")
    out = lines.groupBy("source_file").agg(
        F.sum(w).cast("long").alias("lines"),
        F.sum(F.when(~F.col("malformed") & tok.isNotNull(), w).otherwise(0)).cast("long").alias("with_key"),
        F.sum(F.when(~F.col("malformed") & money.token_is_string(tok), w).otherwise(0)).cast("long").alias("non_null"),
    )
    return out.withColumn("format", F.when(F.col("with_key") == 0, "v1").otherwise("v2"))
