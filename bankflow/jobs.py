"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables
(``cust_feed``, ``acct_feed``, ``txn_feed``, ``stream_feed``, ``dq_rules`` as Parquet)
and returns the job's result DataFrame.

Jobs that land or publish tables write them under a fresh folder inside the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.plans import analytics as A
from bankflow.plans import audits as V
from bankflow.plans import layers as L
from bankflow.plans import profiling as PR
from bankflow.plans import quality as Q
from bankflow.plans import wide as W
from bankflow.operators.rules import RuleSet
from bankflow.plans.backfill import DatedFact, per_date
from bankflow.plans.drift import schema_drift_report as drift_of
from bankflow.plans.features import customer_features as features_of
from bankflow.plans.history import customer_history as history_of
from bankflow.plans.payouts import large_payouts as payouts_of
from bankflow.plans.rings import linked_customers as rings_of
from bankflow.plans.snapshots import merge_deliveries
from bankflow.plans.statements import account_statement as statement_of
from bankflow.plans.statements import monthly_balances as months_of
from bankflow.plans.refresh import refresh_by_delivery
from bankflow.plans.pipeline import AS_OF, RUN_TS, Pipeline
from bankflow.session import scratch_path, stored, use_utc
from bankflow.sources.feeds import Feeds, delivered_lines, load_feed_tables
from bankflow.sources.transactions import parse_lines, scan_view
from bankflow.streaming import events as E


def feeds(spark: SparkSession, folder: str) -> Feeds:
    """The feed tables under ``folder``; timestamps are rendered in UTC."""
    use_utc(spark)
    return load_feed_tables(spark, folder)


def pipeline(spark: SparkSession, folder: str, share_lines: bool = False) -> Pipeline:
    """The batch pipeline of one run over the feed tables under ``folder``."""
    return Pipeline(spark, feeds(spark, folder), run_ts=RUN_TS, as_of=AS_OF, share_lines=share_lines)


def _raw_lines(spark, folder):
    f = feeds(spark, folder)
    return parse_lines(f.transactions)


def _stream_lines(f: Feeds) -> DataFrame:
    return parse_lines(f.stream, keep=("arrived_at",))


# ------------------------------------------------------------ scans and profiles

def transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines parsed with the declared schema: quoted amounts and malformed lines marked."""
    return scan_view(_raw_lines(spark, folder))


def schema_drift(spark, folder):
    """Per transaction file: lines, lines with the merchant_subcategory key, non-null values, v1/v2 format."""
    use_utc(spark)
    return PR.schema_drift(parse_lines(delivered_lines(spark, folder, "transactions"), keep=("copies",)))


def schema_drift_report(spark, folder):
    """Every published or occurring field of each transaction and stream file: new, missing, retyped or ok."""
    use_utc(spark)
    return drift_of({feed: delivered_lines(spark, folder, feed) for feed in ("transactions", "stream")})


def file_manifest(spark, folder):
    """Every delivered file of every feed with record, malformed and distinct-key counts and its delivery date."""
    f = feeds(spark, folder)
    lines, stream = (parse_lines(delivered_lines(spark, folder, feed), keep=("copies",)) for feed in ("transactions", "stream"))
    return PR.feed_file_manifest(f.customers, f.accounts, lines, stream)


def date_forms(spark, folder):
    """Every raw date value of the three feeds with its parsed date and form (ISO, DMY, EPOCH, INVALID)."""
    p = pipeline(spark, folder)
    return PR.normalize_dates(p.feeds.customers, p.feeds.accounts, p.profiled_lines)


def money_conversion(spark, folder):
    """Outcome counts and totals of converting amounts and balances to decimal(18,2)."""
    p = pipeline(spark, folder)
    return PR.cast_money(p.feeds.accounts, p.profiled_lines)


def risk_scores(spark, folder):
    """Each raw risk-score spelling with the whole number it states, or null."""
    return PR.cast_integer(feeds(spark, folder).customers)


def line_timestamps(spark, folder):
    """Each well-formed transaction line's UTC timestamp from its parsed date and time of day."""
    return PR.combine_timestamps(_raw_lines(spark, folder))


def code_spellings(spark, folder):
    """Each raw spelling of every enumerated code with its standard form and whether it is allowed."""
    p = pipeline(spark, folder)
    return PR.normalize_codes(p.feeds.customers, p.feeds.accounts, p.profiled_lines)


def coordinates(spark, folder):
    """Each raw coordinate text split into latitude and longitude."""
    return PR.split_coordinates(pipeline(spark, folder).profiled_lines)


def currency_spellings(spark, folder):
    """Each raw currency token of the batch and stream feeds with its repair and variant flag."""
    p = pipeline(spark, folder)
    return PR.normalize_currency(p.profiled_lines, _stream_lines(p.feeds))


def province_spellings(spark, folder):
    """Each raw province spelling with its canonical province name, or null."""
    p = pipeline(spark, folder)
    return PR.normalize_province(p.feeds.customers, p.profiled_lines)


def mobile_numbers(spark, folder):
    """Each raw mobile-number spelling with all whitespace removed."""
    return PR.normalize_mobile_numbers(feeds(spark, folder).accounts)


def hash_keys(spark, folder):
    """The SHA-256 based surrogate key of every distinct customer, account and transaction key."""
    p = pipeline(spark, folder)
    return PR.surrogate_key_hash(p.feeds.customers, p.feeds.accounts, p.profiled_lines)


def dense_keys(spark, folder):
    """The wide profile's dense 1..N keys of customers and accounts in key order."""
    f = feeds(spark, folder)
    c = W.dim_customers_wide(spark, f.customers, AS_OF).select(
        F.lit("customer").alias("entity"), F.col("customer_id").alias("natural_key"), F.col("customer_sk").alias("sk"))
    a = W.dim_accounts_wide(spark, f.accounts).select(
        F.lit("account").alias("entity"), F.col("account_id").alias("natural_key"), F.col("account_sk").alias("sk"))
    return c.unionByName(a)


def ages_calendar(spark, folder):
    """Each clean customer's age in completed calendar years and the wide profile's band."""
    return A.customer_ages(pipeline(spark, folder).customers, AS_OF, "calendar")


def ages_contract(spark, folder):
    """Each clean customer's age in 365.25-day years and the published Gold band (null for minors)."""
    return A.customer_ages(pipeline(spark, folder).customers, AS_OF, "contract")


# ------------------------------------------------------------ Silver

def clean_customers(spark, folder):
    """Silver customers: one typed row per key from its latest delivery."""
    return pipeline(spark, folder).customers


def clean_accounts(spark, folder):
    """Silver accounts: one typed row per key from its latest delivery."""
    return pipeline(spark, folder).accounts


def clean_transactions(spark, folder):
    """Silver transactions: the earliest copy of every id, typed and repaired, with its issues."""
    return pipeline(spark, folder).transactions


def account_customer_link(spark, folder):
    """Each clean account whose owner is a clean customer, as (customer_id, account_id)."""
    return pipeline(spark, folder).link


def enrich_transactions(spark, folder):
    """Each clean transaction with its owning customer, null when the account or owner is unknown."""
    p = pipeline(spark, folder)
    return p.transactions.select("transaction_id", "account_id").join(p.link, "account_id", "left").select(
        "transaction_id", "account_id", "customer_id")


def accounts_upsert(spark, folder):
    """The keyed account snapshot after merging every delivery in date order."""
    return merge_deliveries(spark, feeds(spark, folder).accounts, scratch_path(spark, "accounts-snapshot"))


# ------------------------------------------------------------ Gold

def dim_customers(spark, folder):
    """Gold customer dimension (nine columns, hash key, age band)."""
    return pipeline(spark, folder).dim_customers


def dim_accounts(spark, folder):
    """Gold account dimension of owned accounts (eleven columns, hash key)."""
    return pipeline(spark, folder).dim_accounts


def fact_transactions(spark, folder):
    """Gold transaction fact of the kept lines (fifteen columns, hash keys, one flag)."""
    return pipeline(spark, folder).fact


def dim_customers_wide(spark, folder):
    """The wide profile's fifteen-column customer dimension with dense keys."""
    return W.dim_customers_wide(spark, feeds(spark, folder).customers, AS_OF)


def dim_accounts_wide(spark, folder):
    """The wide profile's twelve-column account dimension with dense keys."""
    return W.dim_accounts_wide(spark, feeds(spark, folder).accounts)


def validity_flags(spark, folder):
    """The wide profile's five validity checks per transaction id and their conjunction."""
    return W.validity_flags(_raw_lines(spark, folder))


def fact_transactions_wide(spark, folder):
    """The wide profile's eighteen-column fact of valid rows; orphans keep null keys."""
    f = feeds(spark, folder)
    return W.fact_transactions_wide(parse_lines(f.transactions), W.dim_accounts_wide(spark, f.accounts),
                                    W.dim_customers_wide(spark, f.customers, AS_OF))


def wide_counts(spark, folder):
    """The wide profile's count report, also written as a JSON document under ``transactions``."""
    counts = W.count_report(W.validity_flags(_raw_lines(spark, folder)))
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    doc = counts.select(F.struct("total_count", "valid_count", "invalid_count").alias("transactions"))
    Q.write_json_document(doc, scratch_path(spark, "dq-counts"))
    return counts


# ------------------------------------------------------------ validation queries and reports

def volume_by_type(spark, folder):
    """Validation query 1: count, total and share of fact rows per transaction type."""
    return A.volume_by_type(pipeline(spark, folder).fact)


def province_distribution(spark, folder):
    """Validation query 3: distinct accounts per customer province."""
    p = pipeline(spark, folder)
    return A.province_distribution(p.dim_accounts, p.dim_customers)


def province_distribution_approx(spark, folder):
    """HyperLogLog estimate of distinct accounts per customer province."""
    p = pipeline(spark, folder)
    return A.province_distribution_approx(p.dim_accounts, p.dim_customers)


def unlinked_accounts(spark, folder):
    """Validation query 2: accounts whose customer is missing (expected 0)."""
    p = pipeline(spark, folder)
    return A.unlinked_accounts(p.dim_accounts, p.dim_customers)


def flagged_vs_clean(spark, folder):
    """Clean and flagged fact rows as two labelled rows."""
    return A.flagged_vs_clean(pipeline(spark, folder).fact)


def last_50_per_account(spark, folder):
    """The fifty newest fact transactions of every account."""
    p = pipeline(spark, folder)
    return A.last_n_per_account(p.fact, p.dim_accounts, 50)


def daily_volume(spark, folder):
    """Daily count, amount and active accounts per transaction type."""
    return A.daily_volume(pipeline(spark, folder).fact)


def account_activity(spark, folder):
    """Per-account counts, money in and out, net movement and first and last times."""
    p = pipeline(spark, folder)
    return A.account_activity(p.fact, p.dim_accounts)


def channel_mix_by_province(spark, folder):
    """Share of each channel within each customer province."""
    p = pipeline(spark, folder)
    return A.channel_mix_by_province(p.fact, p.dim_customers)


def merchant_category_spend(spark, folder):
    """Monthly debit spend per merchant category."""
    return A.merchant_category_spend(pipeline(spark, folder).fact)


def amount_percentiles_by_type(spark, folder):
    """Approximate p50, p90 and p99 of amounts per transaction type."""
    return A.amount_percentiles_by_type(pipeline(spark, folder).fact)


def stream_tables(p: Pipeline) -> tuple[DataFrame, DataFrame]:
    """Final stream state computed as one batch over the whole stream table."""
    ev = E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts)
    now = F.current_timestamp()
    return (E.apply_balances(None, E.balance_deltas(ev), p.dim_accounts, now), E.apply_recent(None, ev, now))


def table_row_counts(spark, folder):
    """Row counts of the Gold tables and the stream state tables."""
    p = pipeline(spark, folder)
    bal, rec = stream_tables(p)
    return A.row_counts({"dim_customers": p.dim_customers, "dim_accounts": p.dim_accounts,
                         "fact_transactions": p.fact, "current_balances": bal, "recent_transactions": rec})


# ------------------------------------------------------------ data quality

def null_required(spark, folder):
    """Records missing each mandatory field of the transaction and account feeds."""
    return Q.null_required(pipeline(spark, folder))


def type_mismatch(spark, folder):
    """Surviving transactions whose amount arrived as text or does not convert."""
    return Q.type_mismatch(pipeline(spark, folder))


def domain_violations(spark, folder):
    """Codes outside their domain after trimming and upper-casing."""
    p = pipeline(spark, folder)
    return PR.domain_violations(p.feeds.customers, p.feeds.accounts, p.profiled_lines)


def date_format_counts(spark, folder):
    """Non-ISO date values by feed, field and form."""
    p = pipeline(spark, folder)
    return PR.date_format_counts(p.feeds.customers, p.feeds.accounts, p.profiled_lines)


def currency_variants(spark, folder):
    """Surviving transactions whose currency is not exactly ZAR."""
    return Q.currency_variants(pipeline(spark, folder))


def orphans(spark, folder):
    """Surviving transactions whose account is not in the account dimension, with the cause."""
    return Q.orphans(pipeline(spark, folder))


def duplicates(spark, folder):
    """Transaction ids delivered more than once: copies, kept time, spread and files."""
    return Q.duplicates(pipeline(spark, folder))


def rule_decisions(spark, folder):
    """Every raw line with its issues and the rule set's keep or exclude decision."""
    return pipeline(spark, folder).rule_decisions


def quarantine(spark, folder):
    """Every excluded record of every feed with its key, reason and raw record."""
    return Q.quarantine(pipeline(spark, folder))


def dq_report(spark, folder):
    """Per-issue report rows; the whole report document is also written as JSON."""
    started = time.time()
    p = pipeline(spark, folder, share_lines=True)
    rows = stored(spark, Q.report_rows(p), "dq-report-rows")
    doc = Q.report_document(p, started, rows)
    Q.write_json_document(doc, scratch_path(spark, "dq-report"))
    return rows


def flag_summary(spark, folder):
    """Total, clean and flagged fact rows with a count per flag."""
    return Q.flag_summary(pipeline(spark, folder).fact)


def reconcile(spark, folder):
    """Raw minus quarantined equals Gold, per source."""
    return Q.reconcile(pipeline(spark, folder, share_lines=True))


# ------------------------------------------------------------ audits

def audit_keys(spark, folder):
    """Null and repeated surrogate keys per Gold table."""
    p = pipeline(spark, folder)
    return V.key_audit({"dim_customers": (p.dim_customers, "customer_sk"), "dim_accounts": (p.dim_accounts, "account_sk"),
                        "fact_transactions": (p.fact, "transaction_sk")})


def audit_foreign_keys(spark, folder):
    """Unresolved references from the fact and from accounts."""
    p = pipeline(spark, folder)
    return V.foreign_key_audit(p.fact, p.dim_accounts, p.dim_customers)


def audit_contract(spark, folder):
    """Violations of the published Gold contract per table and check."""
    p = pipeline(spark, folder)
    return V.contract_audit({"dim_customers": p.dim_customers, "dim_accounts": p.dim_accounts,
                             "fact_transactions": p.fact})


def audit_province(spark, folder):
    """Fact rows whose province differs from the owner's."""
    p = pipeline(spark, folder)
    return V.province_audit(p.fact, p.dim_customers)


def audit_tolerance(spark, folder, expected=None):
    """Province counts checked against expected ones (province, account_count) within 5%.

    Without an ``expected`` table, the HyperLogLog estimates of the same counts stand in for it.
    """
    p = pipeline(spark, folder)
    actual = A.province_distribution(p.dim_accounts, p.dim_customers)
    if expected is None:
        expected = A.province_distribution_approx(p.dim_accounts, p.dim_customers).select(
            "province", F.round("approx_account_count").cast("long").alias("account_count"))
    return A.tolerance_check(actual, expected, "province", "account_count", 0.05)


# ------------------------------------------------------------ stream (batch form)

def stream_clean(spark, folder):
    """Acceptable stream events, each id once, first arrival winning."""
    return E.clean_events(feeds(spark, folder).stream).select(*E.EVENT_COLUMNS)


def stream_known_events(spark, folder):
    """Clean stream events of accounts known to the batch layer."""
    p = pipeline(spark, folder)
    return E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts).select(*E.EVENT_COLUMNS)


def stream_latency(spark, folder):
    """Accepted stream events per delay band against the 300 s and 600 s targets."""
    p = pipeline(spark, folder)
    return E.latency_bands(E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts))


def stream_late_events(spark, folder):
    """Stream events older than an event of the same account from an earlier file."""
    p = pipeline(spark, folder)
    return E.late_events(E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts))


# ------------------------------------------------------------ layers

def silver_build(spark, folder):
    """Land Bronze and write the five Silver tables; returns their row counts."""
    f = feeds(spark, folder)
    root = scratch_path(spark, "medallion")
    L.land_bronze(spark, f, root, RUN_TS).collect()
    return L.build_silver(spark, L.bronze_feeds(spark, root, f.rules), root, RUN_TS)


def silver_build_wide(spark, folder):
    """Land Bronze and write the wide profile's Silver tables; returns its transactions with checks and owner."""
    f = feeds(spark, folder)
    root = scratch_path(spark, "medallion")
    L.land_bronze(spark, f, root, RUN_TS).collect()
    L.build_silver_wide(spark, L.bronze_feeds(spark, root, f.rules), root, RUN_TS)
    return L.read_table(spark, f"{root}/silver/transactions")


def gold_build(spark, folder):
    """Land Bronze, build Silver and publish the Gold star schema and report; returns the table row counts."""
    f = feeds(spark, folder)
    root = scratch_path(spark, "medallion")
    L.land_bronze(spark, f, root, RUN_TS).collect()
    bronze = L.bronze_feeds(spark, root, f.rules)
    L.build_silver(spark, bronze, root, RUN_TS)
    return L.build_gold(spark, bronze, root, RUN_TS, AS_OF)


def gold_build_wide(spark, folder):
    """Land Bronze and publish the wide star schema and count report; returns the row counts."""
    f = feeds(spark, folder)
    root = scratch_path(spark, "medallion")
    L.land_bronze(spark, f, root, RUN_TS).collect()
    return L.build_gold_wide(spark, L.bronze_feeds(spark, root, f.rules), root, AS_OF)


def segment_activity(spark, folder):
    """Per customer segment: customers, active customers, transactions, money in and out."""
    p = pipeline(spark, folder)
    return A.segment_activity(p.fact, p.dim_customers)


def quarantine_by_reason(spark, folder):
    """Quarantined records per source, reason and delivered file, with the share of the file."""
    return Q.quarantine_by_reason(pipeline(spark, folder))


def dq_report_document(spark, folder):
    """The whole data-quality report as one row: run time, stage, raw counts, issues, Gold counts, duration."""
    started = time.time()
    return Q.report_document(pipeline(spark, folder, share_lines=True), started)


def gold_refresh(spark, folder):
    """Size of the stored Gold tables and quarantine after each delivery was applied to them."""
    f = feeds(spark, folder)
    return refresh_by_delivery(spark, f, RuleSet.from_frame(f.rules), scratch_path(spark, "gold-store"))


def customer_history(spark, folder):
    """Every version of each customer's risk, KYC and segment data with its validity dates."""
    return history_of(feeds(spark, folder).customers)


def account_statement(spark, folder):
    """Every batch and stream transaction with its account's balance after it."""
    p = pipeline(spark, folder)
    events = E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts)
    return statement_of(spark, p.fact, p.dim_accounts, events)


def large_payouts(spark, folder):
    """Episodes in which an account pays out 25,000 or more within 24 hours, over batch and stream."""
    p = pipeline(spark, folder)
    events = E.known_account_events(E.clean_events(p.feeds.stream), p.dim_accounts)
    return payouts_of(p.fact, p.dim_accounts, events)


def linked_customers(spark, folder):
    """Every customer's group of customers who share a mobile number or a device, directly or through others."""
    p = pipeline(spark, folder)
    return rings_of(spark, p.dim_customers, p.dim_accounts, {
        "mobile number": p.accounts.select("account_id", F.col("mobile_number").alias("value")),
        "device": p.transactions.select("account_id", F.col("device_id").alias("value"))})


def monthly_balances(spark, folder, first=dt.date(2024, 1, 1), last=dt.date(2025, 12, 1)):
    """Opening, closing, average and lowest balance of every account per month, with money in and out."""
    p = pipeline(spark, folder)
    return months_of(p.fact, p.dim_accounts, first, last)


def customer_features(spark, folder, cutoffs=tuple(dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(3, 24))):
    """Past activity of every customer before each cutoff, by default each month's first day from April 2024 to December 2025, and whether the customer then went quiet."""
    p = pipeline(spark, folder)
    return features_of(p.fact, p.dim_customers, cutoffs)


def fact_backfill(spark, folder, first=dt.date(2025, 1, 1), last=dt.date(2025, 3, 31), changes=(("CURRENCY_VARIANT", "QUARANTINED"),)):
    """The fact per date after one period was rebuilt; ``changes`` are (issue code, new action) of the rule set."""
    p = pipeline(spark, folder)
    store = DatedFact(spark, scratch_path(spark, "dated-fact"))
    store.build(p)
    store.rebuild(p.rules.with_actions(dict(changes)), p.rules, first, last)
    return per_date(store.fact(), first, last)
