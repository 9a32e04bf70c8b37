"""Stored tables that change delivery by delivery or period by period. All feed rows here are made up for the tests."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest

from bankflow import constants as K
from bankflow import jobs
from bankflow.plans import backfill, features, history, statements
from bankflow.plans.pipeline import Pipeline
from bankflow.sources.feeds import Feeds
from tests.helpers import spark_rows


def line(tid, account, time="10:00:00", day="2025-01-05", **other):
    fields = {"transaction_id": tid, "account_id": account, "transaction_date": day, "transaction_time": time, "transaction_type": "DEBIT",
              "amount": 5.25, "currency": "ZAR", "channel": "POS"} | other
    return json.dumps(fields)


def feeds(spark, rules, customers=(), accounts=(), transactions=()):
    """Feeds from (file, {column: value}) rows and (file, line) rows."""
    def table(fields, rows):
        return spark.createDataFrame([tuple(r.get(f) for f in fields) + (file,) for file, r in rows], ", ".join(f"{f} string" for f in [*fields, "source_file"]))

    return Feeds(table(K.CUSTOMER_FIELDS, customers), table(K.ACCOUNT_FIELDS, accounts),
                 spark.createDataFrame(list(transactions), "source_file string, line string"), rules)


DELIVERIES = [
    {"transactions": [("t_20250106.jsonl", x) for x in (line("t1", "a1"), line("t1", "a1", "10:00:02"), line("t2", "a2"), line("t3", "a9"), "no json", line("", "a1"))]},
    {"accounts": [("a_20250107.csv", {"account_id": "a1", "customer_ref": "c1"}), ("a_20250107.csv", {"account_id": " a2 ", "customer_ref": "c2"}),
                  ("a_20250107.csv", {"account_id": None, "customer_ref": "c1"})],
     "customers": [("c_20250107.csv", {"customer_id": "c1", "segment": "MASS"}), ("c_20250107.csv", {"customer_id": " "})]},
    # The owner of a2 arrives; t1 has an earlier copy.
    {"customers": [("c_20250108.csv", {"customer_id": "c2"}), ("c_20250108.csv", {"customer_id": "c1", "segment": "PRIVATE"})],
     "transactions": [("t_20250108.jsonl", line("t1", "a1", "09:00:00", "2025-01-04")), ("t_20250108.jsonl", line("t4", "a2"))]},
    # a1 moves to an unknown owner, which takes its transactions out of the fact; a2 changes hands.
    {"accounts": [("a_20250109.csv", {"account_id": "a1", "customer_ref": "c7"}), ("a_20250109.csv", {"account_id": "a2", "customer_ref": "c1"})]},
]
TABLES = ["dim_customers", "dim_accounts", "fact_transactions", "quarantine"]


def test_lines_are_ranked_before_their_fields_are_parsed(spark, small):
    p = jobs.pipeline(spark, small)
    for lines in (p.annotated_lines, p.annotated_first_copies, p.lines_by_day):
        plan = spark._jvm.PythonSQLUtils.explainString(lines._jdf.queryExecution(), "formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert any("line#" in columns or "__first" in columns or "min#" in columns for columns in moved)
        assert not any("device_id" in columns for columns in moved)


def test_features_copy_sums_to_cutoffs_within_the_customers_task(spark, small):
    plan = spark._jvm.PythonSQLUtils.explainString(jobs.customer_features(spark, small)._jdf.queryExecution(), "formatted")
    assert "Expand" not in plan
    assert not [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan) if "cutoff#" in columns and "merchant_category#" in columns]


def test_history_grows_by_delivery_as_in_one_run(spark, small):
    changes = [{"segment": "MASS", "risk_score": None}, {"segment": " mass"}, {"segment": "PRIVATE"}, {"segment": "PRIVATE", "risk_score": "3"}, {"segment": "MASS"}]
    rows = [(f"c_2025010{i}.csv", {"customer_id": " c1 " if i % 2 else "c1", **c}) for i, c in enumerate(changes, 1)]
    rows += [("c_20250103.csv", {"customer_id": "c2", "segment": "HIGH"}), ("c_20250103.csv", {"customer_id": " "})]
    feed = feeds(spark, None, customers=rows).customers
    whole = history.customer_history(feed)
    grown = history.customer_history(feed.filter("source_file < 'c_20250104'"))
    assert spark_rows(history.extend_history(grown, feed.filter("source_file >= 'c_20250104'"))) == spark_rows(whole)
    day = dt.date(2025, 1, 1).replace
    found = [tuple(r) for r in whole.orderBy("customer_id", "version").select("customer_id", "version", "segment", "risk_score", "valid_from", "valid_to", "is_current").collect()]
    assert found == [("c1", 1, "MASS", None, day(day=1), day(day=3), False), ("c1", 2, "PRIVATE", None, day(day=3), day(day=4), False),
                     ("c1", 3, "PRIVATE", 3, day(day=4), day(day=5), False), ("c1", 4, "MASS", None, day(day=5), None, True), ("c2", 1, "HIGH", None, day(day=3), None, True)]


def test_current_versions_are_the_customer_dimension(spark, odd):
    now = jobs.customer_history(spark, odd).filter("is_current").select("customer_id", *history.TRACKED)
    assert spark_rows(now) == spark_rows(jobs.dim_customers(spark, odd).select(now.columns))


def test_statement_runs_from_the_opening_balance(spark):
    at = dt.datetime(2025, 1, 1, 10)
    hour = dt.timedelta(hours=1)
    accounts = spark.createDataFrame([("a", Decimal(100)), ("b", None)], "account_id string, current_balance decimal(18,2)")
    accounts = accounts.selectExpr("cast(conv(substr(sha2(account_id, 256), 1, 15), 16, 10) as bigint) account_sk", "*")
    sk = {r["account_id"]: r["account_sk"] for r in accounts.collect()}
    fact = spark.createDataFrame([(sk["a"], "t1", at, "CREDIT", Decimal(30)), (sk["a"], "t2", at + 5 * hour, "DEBIT", Decimal(10)), (sk["b"], "t3", None, "FEE", Decimal(1))],
                                 "account_sk long, transaction_id string, transaction_timestamp timestamp, transaction_type string, amount decimal(18,2)")
    events = spark.createDataFrame([("a", "t9", at + 6 * hour, "FEE", Decimal(5)), ("a", "t2", at, "FEE", Decimal(7))],
                                   "account_id string, transaction_id string, transaction_timestamp timestamp, transaction_type string, amount decimal(18,2)")
    out = statements.account_statement(spark, fact, accounts, events).collect()
    assert sorted((r["transaction_id"], r["source"], r["balance_after"]) for r in out) == [
        ("t1", "batch", 110), ("t2", "batch", 100), ("t3", "batch", 0), ("t9", "stream", 95)]


def test_monthly_balances_count_back_from_the_current_one(spark):
    accounts = spark.createDataFrame([(1, "a", Decimal(100)), (2, "b", None), (3, "c", Decimal(7))], "account_sk long, account_id string, current_balance decimal(18,2)")
    moves = [(1, dt.date(2025, 12, 31), "CREDIT", 31), (2, dt.date(2025, 11, 1), "FEE", 5), (2, dt.date(2025, 11, 10), "DEBIT", 20),
             (2, dt.date(2025, 11, 20), "REVERSAL", 50), (2, dt.date(2026, 1, 5), "CREDIT", 9), (2, None, "CREDIT", 1000), (2, dt.date(2025, 10, 3), "DEBIT", 4)]
    fact = spark.createDataFrame([(a, d, t, Decimal(v)) for a, d, t, v in moves], "account_sk long, transaction_date date, transaction_type string, amount decimal(18,2)")
    rows = statements.monthly_balances(fact, accounts, dt.date(2025, 11, 1), dt.date(2025, 12, 1)).collect()
    november, december = dt.date(2025, 11, 1), dt.date(2025, 12, 1)
    assert {(r["account_id"], r["month"]): tuple(r)[2:] for r in rows} == {
        ("a", november): (0, 0, 0, 69, 69, 69, 69), ("a", december): (1, 31, 0, 69, 100, 70, 69),
        # Nine days at -39, ten at -59 and eleven at -9.
        ("b", november): (3, 50, 25, -34, -9, Decimal("-34.67"), -59), ("b", december): (0, 0, 0, -9, -9, -9, -9),
        ("c", november): (0, 0, 0, 7, 7, 7, 7), ("c", december): (0, 0, 0, 7, 7, 7, 7)}


def test_features_see_only_what_came_before(spark):
    cutoff = dt.date(2025, 4, 1)
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "customer_sk long, customer_id string")
    # Days from the cutoff: the window starts 90 days before it, the outcome ends 29 days after it.
    moves = [(1, 1, -90, "CREDIT", "FOOD", 5), (1, 2, -1, "DEBIT", None, 3), (1, 2, -1, "FEE", "FOOD", 1), (1, 1, -91, "DEBIT", "FUEL", 99), (1, 1, 30, "DEBIT", "FUEL", 99),
             (2, 3, -10, "DEBIT", "FOOD", 2), (2, 3, 29, "DEBIT", "FUEL", 99), (3, 4, 0, "DEBIT", "FOOD", 2), (3, 4, -91, "DEBIT", "FOOD", 2)]
    fact = spark.createDataFrame([(c, a, cutoff + dt.timedelta(d), t, m, Decimal(v)) for c, a, d, t, m, v in moves],
                                 "customer_sk long, account_sk long, transaction_date date, transaction_type string, merchant_category string, amount decimal(18,2)")
    rows = features.customer_features(fact, customers, [cutoff]).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [("a", 3, 2, 2, 1, 5, 4, 1, True), ("b", 1, 1, 1, 1, 0, 2, 10, False)]


def test_drift_shows_changed_and_missing_balances(spark):
    kind = "account_id string, current_balance decimal(18,2)"
    accounts = spark.createDataFrame([("a", Decimal(100)), ("b", None), ("c", Decimal(1))], kind)
    events = spark.createDataFrame([("a", "CREDIT", Decimal(5)), ("b", "FEE", Decimal(2)), ("b", "DEBIT", Decimal(1))], "account_id string, transaction_type string, amount decimal(18,2)")
    drift = lambda rows: {r["account_id"]: r["drift"] for r in statements.balance_drift(spark.createDataFrame(rows, kind), accounts, events).collect()}
    assert drift([("a", Decimal(105)), ("b", Decimal(-3))]) == {"a": 0, "b": 0}
    assert drift([("a", Decimal(115)), ("x", Decimal(4))]) == {"a": 10, "b": None, "x": 4}


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_backfill_replaces_its_period_only(spark, small, scratch):
    p = jobs.pipeline(spark, small)
    strict = p.rules.with_actions({"CURRENCY_VARIANT": "QUARANTINED", "DUPLICATE_DEDUPED": "KEPT"})
    store = backfill.DatedFact(spark, scratch, "orc")
    store.build(p)
    before, rows = files(scratch), spark_rows(p.fact)
    assert spark_rows(store.fact().select(p.fact.columns)) == rows
    period = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
    for _ in range(2):
        store.rebuild(strict, p.rules, *period)
        changed = before.items() ^ files(scratch).items()
        assert changed and all(re.search("transaction_date=2025-0[1-6]-", name) for name, _ in changed)
        full = Pipeline(spark, p.feeds, rules=strict).fact
        at = p.fact.columns.index("transaction_date")
        inside = lambda r: period[0] <= r[at] <= period[1]
        assert spark_rows(store.fact().select(p.fact.columns)) == sorted([r for r in rows if not inside(r)] + [r for r in spark_rows(full) if inside(r)], key=repr)
    reasons = {r[0] for r in store.rejected().filter("transaction_date between '2025-01-01' and '2025-06-30'").select("reason").distinct().collect()}
    assert "CURRENCY_VARIANT" in reasons and "DUPLICATE_DEDUPED" not in reasons
    plan = store.fact().filter("transaction_date = date'2025-02-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_backfill_over_all_dates_is_the_whole_fact(spark, small, scratch):
    p = jobs.pipeline(spark, small)
    none = p.rules.with_actions({"TYPE_MISMATCH": "QUARANTINED", "DATE_FORMAT": "QUARANTINED"})
    store = backfill.DatedFact(spark, scratch)
    store.build(p)
    store.rebuild(none, p.rules, dt.date(1900, 1, 1), dt.date(2100, 1, 1))
    assert spark_rows(store.fact().select(p.fact.columns)) == spark_rows(Pipeline(spark, p.feeds, rules=none).fact)
