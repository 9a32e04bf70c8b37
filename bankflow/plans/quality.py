"""Data-quality views and reports: what each rule found, what was excluded, and the balance sheet."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.functions import dates
from bankflow.plans import profiling
from bankflow.operators.membership import marked
from bankflow.operators.ranking import repeat_rows
from bankflow.plans.pipeline import Pipeline
from bankflow.plans.silver import has_id, latest_accounts, latest_customers, line_decisions, missing_field


def _survivors(p: Pipeline) -> DataFrame:
    return p.first_copies.filter(F.col("copy_rank") == 1)


def null_required(p: Pipeline) -> DataFrame:
    """Records missing each mandatory field, per feed, before deduplication (one pass per feed)."""
    def per_feed(df: DataFrame, feed: str, fields: list[str], missing, weight: Column) -> DataFrame | None:
        if not fields:
            return None
        counts = df.agg(F.sum(weight).cast("long").alias("records"),
                        *[F.sum(F.when(missing(f), weight).otherwise(0)).cast("long").alias(f"m_{f}") for f in fields])
        long = counts.unpivot(["records"], [f"m_{f}" for f in fields], "field", "missing")
        return long.select(F.lit(feed).alias("feed"), F.substr(F.col("field"), F.lit(3)).alias("field"), "missing", "records")

    def fields_of(feed: str) -> list[str]:
        return list(dict.fromkeys(f for r in p.rules.select(feed, "NULL_REQUIRED") for f in r.fields))

    def blank(f: str) -> Column:
        return F.col(f).isNull() | (F.trim(F.col(f)) == "")

    parts = [
        per_feed(profiling.well_formed(p.profiled_lines), K.TRANSACTIONS, fields_of(K.TRANSACTIONS), missing_field,
                 F.col("copies")),
        per_feed(p.feeds.accounts, K.ACCOUNTS, fields_of(K.ACCOUNTS), blank, F.lit(1)),
    ]
    parts = [x for x in parts if x is not None]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def type_mismatch(p: Pipeline) -> DataFrame:
    """Surviving transactions whose amount arrived as text or does not convert."""
    s = _survivors(p)
    bad = F.col("amount_quoted") | (F.col("amount_present") & F.col("amount").isNull())
    return s.filter(bad).select(
        F.col("tid").alias("transaction_id"),
        "amount_text",
        "amount",
        F.col("amount").isNotNull().alias("castable"),
    )


def currency_variants(p: Pipeline) -> DataFrame:
    """Surviving transactions whose currency is not exactly ZAR, with the repair."""
    s = _survivors(p).filter(F.col("currency_raw").isNotNull() & (F.col("currency_raw") != K.CURRENCY))
    return s.select(
        F.col("tid").alias("transaction_id"), F.col("currency_raw").alias("raw_currency"), "currency",
        F.col("currency").isNotNull().alias("repaired"),
    )


def orphans(p: Pipeline) -> DataFrame:
    """Clean transactions whose account is not in the account dimension, with the cause."""
    t = p.annotated_first_copies.filter((F.col("copy_rank") == 1) & F.col("orphan")).select(
        F.col("tid").alias("transaction_id"), F.col("acct").alias("account_id"))
    known = p.accounts.select("account_id", F.lit(True).alias("__known"))
    t = t.join(known, "account_id", "left")
    return t.select(
        "transaction_id", "account_id",
        F.when(F.col("__known"), "NO_CUSTOMER").otherwise("NO_ACCOUNT").alias("cause"),
    )


def duplicates(p: Pipeline) -> DataFrame:
    """Transaction ids delivered on two or more lines."""
    ts = F.col("txn_ts")
    g = p.profiled_lines.filter(has_id()).groupBy(F.col("tid").alias("transaction_id")).agg(
        F.sum("copies").cast("long").alias("copies"),
        F.min(ts).alias("kept_timestamp"),
        (F.unix_seconds(F.max(ts)) - F.unix_seconds(F.min(ts))).alias("spread_seconds"),
        F.count_distinct("source_file").alias("files"),
    )
    g = g.filter(F.col("copies") >= 2)
    return g.select("transaction_id", "copies", (F.col("copies") - 1).alias("removed"), "kept_timestamp",
                    F.coalesce("spread_seconds", F.lit(0)).cast("long").alias("spread_seconds"), "files")


# ------------------------------------------------------------------ quarantine

def maybe_excluded(df: DataFrame, key_col: str, owners: DataFrame | None = None) -> DataFrame:
    """The CSV rows that the quarantine has to judge, and perhaps a few others.

    A row whose key is on no other row, and whose owner is among ``owners``, is surely kept.
    It is left out where it is read, so that few whole rows are sent between tasks.
    """
    key = F.trim(key_col)
    keyed = df.withColumn("__key_hash", F.xxhash64(key))
    repeated = keyed.groupBy("__key_hash").count().filter("count > 1")
    rows = marked(keyed, repeated, "__key_hash").withColumn("__judge", F.col("likely") | F.coalesce(key == "", F.lit(True)))
    if owners is not None:
        named = df.select(F.trim("customer_ref").alias("__owner")).distinct()
        unknown = named.join(owners.select(F.col("customer_id").alias("__owner")), "__owner", "left_anti")
        rows = marked(rows.withColumn("__owner", F.trim("customer_ref")), unknown, "__owner")
        rows = rows.withColumn("__judge", F.col("__judge") | F.col("likely"))
    return rows.filter("__judge").select(df.columns)


def _ranked_csv(df: DataFrame, key_col: str, fields: tuple[str, ...]) -> DataFrame:
    """Distinct CSV rows with copy counts, ranked per trimmed key (rank 1 = the chosen row)."""
    cols = ["source_file", *fields]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    key = F.trim(key_col)
    order = [F.col(c).desc_nulls_last() for c in cols]
    w = Window.partitionBy("__key").orderBy(*order)
    keyed = distinct.withColumn("__key", key)
    with_key = keyed.filter(F.col("__key").isNotNull() & (F.col("__key") != ""))
    no_key = keyed.filter(F.col("__key").isNull() | (F.col("__key") == "")).withColumn("__rank", F.lit(None).cast("int"))
    return with_key.withColumn("__rank", F.row_number().over(w)).unionByName(no_key)


def _raw_record(fields: tuple[str, ...]) -> Column:
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def _csv_quarantine(df: DataFrame, source: str, key_col: str, fields: tuple[str, ...],
                    orphan_owners: DataFrame | None) -> DataFrame:
    r = _ranked_csv(df, key_col, fields)
    base = r.select("source_file", F.trim(key_col).alias("record_key"), _raw_record(fields).alias("raw_record"),
                    "copies", "__rank", *(["customer_ref"] if orphan_owners is not None else []))
    out = base.withColumn("n", F.when(F.col("__rank") == 1, F.col("copies") - 1).otherwise(F.col("copies"))).withColumn(
        "reason", F.when(F.col("__rank").isNull(), "NULL_REQUIRED").otherwise("DUPLICATE_DEDUPED"))
    if orphan_owners is not None:
        chosen = base.filter(F.col("__rank") == 1)
        orph = chosen.withColumn("__owner", F.trim("customer_ref")).join(
            orphan_owners.select(F.col("customer_id").alias("__owner")), "__owner", "left_anti")
        out = out.unionByName(orph.drop("__owner").withColumn("n", F.lit(1).cast("long")).withColumn(
            "reason", F.lit("ORPHANED_ACCOUNT")))
    return out.filter("n > 0").select(F.lit(source).alias("source"), "source_file", "record_key", "reason", "raw_record", "n")


def distinct_quarantine(p: Pipeline, stored_feeds: bool = False) -> DataFrame:
    """Every distinct excluded record of every feed with the number ``n`` of its copies.

    With ``stored_feeds``, feeds and customers are stored tables, cheap to read more than once.
    """
    accounts, customers = p.feeds.accounts, p.feeds.customers
    if stored_feeds:
        accounts, customers = maybe_excluded(accounts, "account_id", p.customers), maybe_excluded(customers, "customer_id")
    lines = p.annotated_lines.withColumn("record_key", F.trim("transaction_id"))
    per_line = line_decisions(lines, ["source_file", "line", "record_key"])
    txn = per_line.filter(~F.col("kept")).select(
        F.lit(K.TRANSACTIONS).alias("source"), "source_file", "record_key", "reason", F.col("line").alias("raw_record"),
        F.col("n").cast("long").alias("n"))
    acct = _csv_quarantine(accounts, K.ACCOUNTS, "account_id", K.ACCOUNT_FIELDS, p.customers)
    cust = _csv_quarantine(customers, K.CUSTOMERS, "customer_id", K.CUSTOMER_FIELDS, None)
    return txn.unionByName(acct).unionByName(cust)


def quarantine(p: Pipeline, stored_feeds: bool = False) -> DataFrame:
    """Every excluded record of every feed with its source, key, reason and the raw record."""
    return repeat_rows(distinct_quarantine(p, stored_feeds), "n").drop("n")


# ------------------------------------------------------------------ report

ISSUE_TYPES = {
    "duplicate_transactions": (K.TRANSACTIONS, "DUPLICATE_DEDUPED", None),
    "orphaned_transactions": (K.TRANSACTIONS, "ORPHANED_ACCOUNT", None),
    "amount_type_mismatch": (K.TRANSACTIONS, "TYPE_MISMATCH", "amount"),
    "date_format_inconsistency": (K.TRANSACTIONS, "DATE_FORMAT", "transaction_date"),
    "currency_variants": (K.TRANSACTIONS, "CURRENCY_VARIANT", None),
    "null_account_id": (K.ACCOUNTS, "NULL_REQUIRED", "account_id"),
}


def _non_iso(c: Column) -> Column:
    return F.when(c.isNotNull() & (dates.date_form(c) != dates.ISO), 1).otherwise(0)


def _count(cond: Column, weight: Column | None = None) -> Column:
    w = F.lit(1) if weight is None else weight
    return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")


def report_rows(p: Pipeline) -> DataFrame:
    """Per-issue report rows: affected records, share of raw records, action, records in Gold.

    All transaction figures come from one aggregate pass over the annotated
    lines; the account and customer date figures from one pass each.
    """
    survivor = F.col("copy_rank") == 1
    kept = F.col("kept")
    orphan = F.coalesce(F.col("orphan"), F.lit(False))
    amount = F.col("amount_quoted") | (F.col("amount_present") & F.col("amount").isNull())
    ccy = F.col("currency_raw").isNotNull() & (F.col("currency_raw") != K.CURRENCY)
    non_iso = F.col("date_raw").isNotNull() & (F.col("date_form") != dates.ISO)
    t = p.annotated_lines.agg(
        F.sum(F.col("copies")).cast("long").alias("raw"),
        _count(F.lit(True), F.col("dup_copies")).alias("dup"),
        _count(F.col("dup_kept"), F.col("dup_copies")).alias("dup_out"),
        _count(survivor & orphan).alias("orphan"), _count(survivor & orphan & kept).alias("orphan_out"),
        _count(survivor & amount).alias("amount"), _count(survivor & amount & kept).alias("amount_out"),
        _count(survivor & ccy).alias("ccy"), _count(survivor & ccy & kept).alias("ccy_out"),
        _count(survivor & non_iso).alias("date"), _count(survivor & non_iso & kept).alias("date_out"),
    )
    owned = p.dim_accounts.select(F.col("account_id").alias("__key"), F.lit(True).alias("__gold"))
    accts = latest_accounts(p.feeds.accounts).join(owned, "__key", "left")
    n_dates = _non_iso(F.col("open_date")) + _non_iso(F.col("last_activity_date"))
    a = accts.agg(F.coalesce(F.sum(n_dates), F.lit(0)).cast("long").alias("acct_dates"),
                  F.coalesce(F.sum(F.when(F.col("__gold"), n_dates)), F.lit(0)).cast("long").alias("acct_dates_out"))
    c = latest_customers(p.feeds.customers).agg(
        F.coalesce(F.sum(_non_iso(F.col("dob"))), F.lit(0)).cast("long").alias("cust_dates"))
    n = p.feeds.accounts.agg(
        F.count(F.lit(1)).alias("acct_raw"),
        F.count_if(F.col("account_id").isNull() | (F.trim("account_id") == "")).alias("null_acct"))
    row = _one_row(t, a, c, n)

    def issue(name: str, affected: Column, in_output: Column, raw: Column) -> Column:
        return F.struct(F.lit(name).alias("issue_type"), affected.alias("affected"), in_output.alias("in_output"),
                        raw.alias("n"))

    col = F.col
    dates_all = col("date") + col("acct_dates") + col("cust_dates")
    dates_out = col("date_out") + col("acct_dates_out") + col("cust_dates")
    stacked = row.select(F.explode(F.array(
        issue("duplicate_transactions", col("dup"), col("dup_out"), col("raw")),
        issue("orphaned_transactions", col("orphan"), col("orphan_out"), col("raw")),
        issue("amount_type_mismatch", col("amount"), col("amount_out"), col("raw")),
        issue("date_format_inconsistency", dates_all, dates_out, col("raw")),
        issue("currency_variants", col("ccy"), col("ccy_out"), col("raw")),
        issue("null_account_id", col("null_acct"), F.lit(0).cast("long"), col("acct_raw")),
    )).alias("x")).select("x.*")

    actions = [(name, p.rules.action(feed, code, field) or p.rules.action(feed, code)) for name, (feed, code, field)
               in ISSUE_TYPES.items()]
    action_map = F.create_map(*[x for name, act in actions for x in (F.lit(name), F.lit(act))])
    pct = F.round(F.col("affected").cast("decimal(30,0)") * 100 / F.col("n").cast("decimal(30,0)"), 2)
    return stacked.filter(F.col("affected") > 0).select(
        "issue_type",
        F.col("affected").cast("long").alias("records_affected"),
        pct.cast("decimal(5,2)").alias("percentage_of_total"),
        F.try_element_at(action_map, F.col("issue_type")).alias("handling_action"),
        F.col("in_output").cast("long").alias("records_in_output"),
    )


def source_counts(p: Pipeline) -> DataFrame:
    """Raw record counts per source as one row of accounts_raw, transactions_raw, customers_raw."""
    a = p.feeds.accounts.agg(F.count(F.lit(1)).alias("accounts_raw"))
    if p.share_lines:
        t = p.annotated_lines.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("transactions_raw"))
    else:
        t = p.feeds.transactions.agg(F.count(F.lit(1)).alias("transactions_raw"))
    c = p.feeds.customers.agg(F.count(F.lit(1)).alias("customers_raw"))
    return _one_row(a, t, c)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (joined on a constant key, never a cross product)."""
    out = frames[0].withColumn("__one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("__one", F.lit(1)), "__one")
    return out.drop("__one")


def gold_counts(p: Pipeline) -> DataFrame:
    return _one_row(
        p.kept_lines.agg(F.count(F.lit(1)).alias("fact_transactions")),
        p.dim_accounts.agg(F.count(F.lit(1)).alias("dim_accounts")),
        p.dim_customers.agg(F.count(F.lit(1)).alias("dim_customers")),
    )


def report_document(p: Pipeline, started: float, rows: DataFrame | None = None, stage: str = "2",
                    schema_id: str = "bankflow/dq-report/v1") -> DataFrame:
    """The whole report as one row, ready to write as one JSON document.

    ``rows`` are the report rows if they are computed already.  The report is computed
    here, so that its duration since ``started`` includes its own time.
    """
    issues = (report_rows(p) if rows is None else rows).agg(
        F.sort_array(F.collect_list(F.struct(
            "issue_type", "records_affected",
            F.col("percentage_of_total").cast("double").alias("percentage_of_total"),
            "handling_action", "records_in_output"))).alias("dq_issues"))
    src = source_counts(p).select(F.struct("accounts_raw", "transactions_raw", "customers_raw").alias("source_record_counts"))
    gc = gold_counts(p).select(F.struct("fact_transactions", "dim_accounts", "dim_customers").alias("gold_layer_record_counts"))
    run_ts = p.run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    doc = _one_row(src, issues, gc)
    doc = doc.select(
        F.lit(schema_id).alias("$schema"), F.lit(run_ts).alias("run_timestamp"), F.lit(stage).alias("stage"),
        "source_record_counts", "dq_issues", "gold_layer_record_counts",
    )
    doc = p.spark.createDataFrame(doc.collect(), doc.schema)
    return doc.withColumn("execution_duration_seconds", F.lit(int(time.time() - started)).cast("long"))


def write_json_document(doc: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON document (one part file) at ``path``."""
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def flag_summary(fact: DataFrame) -> DataFrame:
    """Total, clean and flagged fact rows and a count per flag code."""
    per_flag = fact.groupBy("dq_flag").agg(F.count(F.lit(1)).alias("n"))
    return per_flag.agg(
        F.sum("n").cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("dq_flag").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("clean_records"),
        F.coalesce(F.sum(F.when(F.col("dq_flag").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("flagged_records"),
        F.map_from_entries(F.filter(F.collect_list(F.struct("dq_flag", "n")), lambda e: e["dq_flag"].isNotNull())
                           ).alias("flag_counts"),
    ).select("total_records", "clean_records", "flagged_records",
             F.col("flag_counts").cast("map<string,bigint>").alias("flag_counts"))


def reconcile(p: Pipeline) -> DataFrame:
    """Raw minus quarantined equals Gold, per source."""
    q = distinct_quarantine(p).groupBy("source").agg(F.sum("n").alias("quarantined_count"))
    raw = (p.feeds.customers.agg(F.count(F.lit(1)).alias("raw_count")).withColumn("source", F.lit(K.CUSTOMERS))
           .unionByName(p.feeds.accounts.agg(F.count(F.lit(1)).alias("raw_count")).withColumn("source", F.lit(K.ACCOUNTS)))
           .unionByName(p.feeds.transactions.agg(F.count(F.lit(1)).alias("raw_count")).withColumn("source", F.lit(K.TRANSACTIONS))))
    gold = (p.dim_customers.agg(F.count(F.lit(1)).alias("gold_count")).withColumn("source", F.lit(K.CUSTOMERS))
            .unionByName(p.dim_accounts.agg(F.count(F.lit(1)).alias("gold_count")).withColumn("source", F.lit(K.ACCOUNTS)))
            .unionByName(p.fact.agg(F.count(F.lit(1)).alias("gold_count")).withColumn("source", F.lit(K.TRANSACTIONS))))
    out = raw.join(gold, "source").join(q, "source", "left")
    qc = F.coalesce(F.col("quarantined_count"), F.lit(0)).cast("long")
    return out.select("source", F.col("raw_count").cast("long"), qc.alias("quarantined_count"),
                      F.col("gold_count").cast("long"), ((F.col("raw_count") - qc) == F.col("gold_count")).alias("balanced"))


def quarantine_by_reason(p: Pipeline) -> DataFrame:
    """Quarantined records per source, reason and delivered file, with the share of the file's records."""
    q = distinct_quarantine(p).groupBy("source", "source_file", "reason").agg(F.sum("n").alias("records"))
    raw = (p.feeds.customers.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_records"))
           .withColumn("source", F.lit(K.CUSTOMERS))
           .unionByName(p.feeds.accounts.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_records"))
                        .withColumn("source", F.lit(K.ACCOUNTS)))
           .unionByName(p.feeds.transactions.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_records"))
                        .withColumn("source", F.lit(K.TRANSACTIONS))))
    j = q.join(raw, ["source", "source_file"])
    share = F.round(F.col("records").cast("decimal(30,0)") * 100 / F.col("file_records").cast("decimal(30,0)"), 2)
    return j.select("source", "source_file", "reason", "records", share.cast("decimal(5,2)").alias("pct_of_file"))
