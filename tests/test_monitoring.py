"""Reports for fraud and compliance teams. All rows written here are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankflow import jobs
from bankflow.operators.components import connected_components
from bankflow.plans.payouts import large_payouts
from bankflow.plans.rings import linked_customers
from tests.helpers import spark_rows

NOON = dt.datetime(2025, 1, 1, 12)
MOVES = "transaction_id string, transaction_timestamp timestamp, transaction_type string, amount decimal(18,2)"


def payouts(spark, batch, live=()):
    """Episodes of (account, hours after noon, type, amount) rows: account, first and last hour, breaches, peak."""
    accounts = spark.createDataFrame([("a",), ("b",)], "account_id string").selectExpr("account_id", "cast(conv(substr(sha2(account_id, 256), 1, 15), 16, 10) as bigint) account_sk")
    at = lambda h: None if h is None else NOON + dt.timedelta(hours=h)
    table = lambda rows, name: spark.createDataFrame([(a, f"{name}{i}", at(h), kind, Decimal(v)) for i, (a, h, kind, v) in enumerate(rows)], f"account_id string, {MOVES}")
    fact = table(batch, "t").join(accounts, "account_id").drop("account_id")
    hours = lambda t: (t - NOON).total_seconds() / 3600
    return sorted((r[0], hours(r[1]), hours(r[2]), r[3], r[4]) for r in large_payouts(fact, accounts, table(live, "s")).collect())


def test_small_debits_reach_the_limit_together(spark):
    assert payouts(spark, [("a", 0, "DEBIT", 12000), ("a", 11, "DEBIT", 12000), ("a", 11, "CREDIT", 9000)], [("a", 13, "DEBIT", 1000)]) == [("a", 13, 13, 1, 25000)]


def test_the_look_back_leaves_out_its_first_moment(spark):
    assert payouts(spark, [("a", 0, "DEBIT", 20000), ("a", 24, "DEBIT", 5000), ("b", 0.5, "DEBIT", 20000), ("b", 24, "DEBIT", 5000)]) == [("b", 24, 24, 1, 25000)]


def test_episodes_part_after_more_than_a_day(spark):
    big = lambda *hours: [("a", h, "DEBIT", 30000) for h in hours]
    assert payouts(spark, big(0, 24, 48, 72.5)) == [("a", 0, 48, 3, 30000), ("a", 72.5, 72.5, 1, 30000)]
    assert payouts(spark, big(0, 0, 1) + [("a", None, "DEBIT", 90000)]) == [("a", 0, 1, 3, 90000)]
    assert payouts(spark, []) == []


def test_components_of_text_ids(spark):
    links = [("é", "z"), ("z", "b"), ("B", "c"), ("c", "c")] + [(f"n{i:03}", f"n{i + 1:03}") for i in range(40)]
    got = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(links, "u string, v string")).collect()}
    assert got == {"é": "b", "z": "b", "b": "b", "B": "B", "c": "B"} | {f"n{i:03}": "n000" for i in range(41)}


def test_links_carry_on_over_numbers_and_devices(spark):
    customers = spark.createDataFrame([(c,) for c in "abcdef"], "customer_id string")
    accounts = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "b"), ("4", "c"), ("5", "d"), ("6", "e")], "account_id string, customer_id string")
    numbers = spark.createDataFrame([("1", "+27"), ("2", "+27"), ("5", ""), ("6", "  "), ("4", None), ("9", "+27")], "account_id string, value string")
    devices = spark.createDataFrame([("3", "x"), ("3", "x"), ("4", "x"), ("5", "+27"), ("6", "\t"), ("5", "\t")], "account_id string, value string")
    got = linked_customers(spark, customers, accounts, {"mobile number": numbers, "device": devices})
    assert spark_rows(got) == [("a", "a", 3, 4), ("b", "a", 3, 4), ("c", "a", 3, 4), ("d", "d", 1, 1), ("e", "e", 1, 1), ("f", "f", 1, 0)]


@pytest.mark.parametrize("which,digits", [("medium", 4), ("odd", 99)])
def test_groups_match_a_search_on_plain_sets(spark, request, which, digits):
    """Whole values rarely meet in small tables, so one case compares the last digits of numbers and devices."""
    folder = request.getfixturevalue(which)
    p = jobs.pipeline(spark, folder)
    owner = {r["account_id"]: r["customer_id"] for r in p.dim_accounts.collect()}
    details = {"number": p.accounts.select("account_id", F.right("mobile_number", F.lit(digits)).alias("value")),
               "device": p.transactions.select("account_id", F.right("device_id", F.lit(digits)).alias("value"))}
    sharing = {}
    for kind, table in details.items():
        for account, value in table.distinct().collect():
            if value and value.strip() and account in owner:
                sharing.setdefault((kind, value), set()).add(owner[account])
    group = {r["customer_id"]: {r["customer_id"]} for r in p.dim_customers.collect()}
    for customers in sharing.values():
        joined = set().union(*(group[c] for c in customers))
        for c in joined:
            group[c] = joined
    accounts = Counter(owner.values())
    want = {(c, min(g, key=str.encode), len(g), sum(accounts[m] for m in g)) for c, g in group.items()}
    found = jobs.linked_customers(spark, folder) if digits == 99 else linked_customers(spark, p.dim_customers, p.dim_accounts, details)
    assert {tuple(r) for r in found.collect()} == want
    assert digits == 99 or max(n for _, _, n, _ in want) > 1
