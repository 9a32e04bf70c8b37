"""The layer writers: every stage reads what the previous one wrote, and reruns give the same tables."""

import json
import glob
import os

from bankflow import jobs
from bankflow.plans import layers as L
from bankflow.sources import feeds as S
from tests.helpers import spark_rows


def run_all(spark, folder, root):
    f = jobs.feeds(spark, folder)
    L.land_bronze(spark, f, root).collect()
    bronze = L.bronze_feeds(spark, root, f.rules)
    silver = {r[0]: r[1] for r in L.build_silver(spark, bronze, root).collect()}
    gold = {r[0]: r[1] for r in L.build_gold(spark, bronze, root).collect()}
    return silver, gold


def test_layers_equal_the_queries(spark, small, scratch):
    silver, gold = run_all(spark, small, scratch)
    assert set(silver) == set(L.SILVER_TABLES) and set(gold) == set(L.GOLD_TABLES)
    for name, job in (("dim_customers", jobs.dim_customers), ("dim_accounts", jobs.dim_accounts),
                      ("fact_transactions", jobs.fact_transactions)):
        stored = spark.read.parquet(f"{scratch}/gold/{name}")
        expected = job(spark, small)
        assert stored.columns == expected.columns
        assert spark_rows(stored) == spark_rows(expected)
    report = [json.loads(line) for p in glob.glob(f"{scratch}/gold/dq_report/*.json") for line in open(p)]
    assert len(report) == 1
    assert {"run_timestamp", "stage", "source_record_counts", "dq_issues"} <= set(report[0])
    assert report[0]["gold_layer_record_counts"]["fact_transactions"] == gold["fact_transactions"]


def test_rerun_gives_identical_tables(spark, small, scratch):
    first = os.path.join(scratch, "a")
    run_all(spark, small, first)
    before = spark_rows(spark.read.parquet(f"{first}/gold/fact_transactions"))
    run_all(spark, small, first)
    assert spark_rows(spark.read.parquet(f"{first}/gold/fact_transactions")) == before


def test_wide_layer_equals_the_wide_queries(spark, small, scratch):
    f = jobs.feeds(spark, small)
    L.land_bronze(spark, f, scratch).collect()
    counts = {r[0]: r[1] for r in L.build_gold_wide(spark, L.bronze_feeds(spark, scratch, f.rules), scratch).collect()}
    for name, job in (("dim_customers", jobs.dim_customers_wide), ("dim_accounts", jobs.dim_accounts_wide),
                      ("fact_transactions", jobs.fact_transactions_wide)):
        stored = spark.read.parquet(f"{scratch}/gold/{name}")
        assert stored.columns == job(spark, small).columns
        assert spark_rows(stored) == spark_rows(job(spark, small))
        assert counts[name] == stored.count()
    report = [json.loads(line) for p in glob.glob(f"{scratch}/gold/dq_report/*.json") for line in open(p)]
    assert report[0]["transactions"]["valid_count"] == counts["fact_transactions"]


def test_gold_needs_silver(spark, small, scratch):
    from pyspark.errors import AnalysisException
    import pytest

    f = S.load_feed_tables(spark, small)
    L.land_bronze(spark, f, scratch)
    with pytest.raises(AnalysisException):
        L.build_gold(spark, L.bronze_feeds(spark, scratch, f.rules), scratch)


def test_many_rules_are_read(spark):
    from bankflow.operators.rules import RuleSet

    rules = spark.range(1500).selectExpr("string(id) rule_id", "'X' issue_code", "'accounts' feed", "'a|b' field", "'domain' check_kind", "'KEPT' action", "string(null) params")
    assert len(RuleSet.from_frame(rules).rules) == 1500


def test_gold_needs_no_raw_lines_and_takes_a_format_and_partitions(spark, small, scratch):
    f = jobs.feeds(spark, small)
    L.build_silver(spark, f, scratch, fmt="orc")
    no_lines = S.Feeds(f.customers, f.accounts, f.transactions.limit(0), f.rules)
    L.build_gold(spark, no_lines, scratch, fmt="orc", partition_fact_by=["transaction_date"])
    fact = spark.read.orc(f"{scratch}/gold/fact_transactions")
    expected = jobs.fact_transactions(spark, small)
    assert spark_rows(fact.select(expected.columns)) == spark_rows(expected)
    day = fact.agg({"transaction_date": "max"}).first()[0]
    plan = fact.filter(fact.transaction_date == day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_damaged_gold_fails_its_checks(spark, small, scratch):
    run_all(spark, small, scratch)
    balances, recent = jobs.stream_tables(jobs.pipeline(spark, small))
    assert all(r["passed"] for r in L.check_gold(spark, scratch, balances, recent).collect())
    customers = spark.read.parquet(f"{scratch}/gold/dim_customers")
    L.write_table(customers.limit(0), f"{scratch}/gold/dim_customers")
    failed = {r["check_name"] for r in L.check_gold(spark, scratch, balances, recent).collect() if not r["passed"]}
    assert {"tables_non_empty", "unlinked_accounts"} <= failed


def test_wide_silver_holds_every_transaction_with_checks_and_owner(spark, odd):
    silver = jobs.silver_build_wide(spark, odd)
    flags = jobs.validity_flags(spark, odd)
    assert spark_rows(silver.select(flags.columns)) == spark_rows(flags)
    fact = jobs.fact_transactions_wide(spark, odd)
    same = [c for c in fact.columns if c in silver.columns and c != "customer_id"]
    assert spark_rows(silver.filter("dq_is_valid").select(same)) == spark_rows(fact.select(same))
    owned = fact.filter("customer_sk is not null").select("transaction_id", "customer_id")
    assert spark_rows(silver.filter("dq_is_valid and customer_id is not null").select(owned.columns)) == spark_rows(owned)
    assert silver.columns[15:17] == ["ingestion_timestamp", "dq_valid_transaction_id"] and silver.columns[-1] == "customer_id"


def test_wide_gold_reads_the_stored_silver(spark, small, scratch):
    f = jobs.feeds(spark, small)
    assert {r[0] for r in L.build_silver_wide(spark, f, scratch).collect()} == set(L.WIDE_SILVER_TABLES)
    L.write_table(spark.read.parquet(f"{scratch}/silver/transactions").limit(0), f"{scratch}/silver_empty")
    L.write_table(spark.read.parquet(f"{scratch}/silver_empty"), f"{scratch}/silver/transactions")
    counts = {r[0]: r[1] for r in L.publish_gold_wide(spark, scratch).collect()}
    assert counts["fact_transactions"] == 0 < counts["dim_accounts"]


def test_only_copies_and_orphans_are_ranked_between_tasks(spark, small, scratch):
    from pyspark.sql import functions as F

    from bankflow.plans import silver

    # Made-up transactions: (file, id, account, time), or the text of a line that is none.
    given = [("a", "t1", "known", "10:00:00"), ("b", "t1", "known", "09:00:00"), ("b", "t1", "known", "09:00:00"), ("a", "t2", " known ", "10:00:00"),
             ("a", "t3", "lost", "10:00:00"), ("a", "t4", "", "10:00:00"), ("a", "t5", None, None), ("a", None, "known", None), ("b", None, "lost", None)]
    lines = [(f, json.dumps({"transaction_id": t, "account_id": a, "transaction_date": "2025-01-01", "transaction_time": at})) for f, t, a, at in given]
    lines = spark.createDataFrame([*lines, ("a", "no json"), ("a", "no json"), ("b", "no json")], "source_file string, line string")
    known = spark.createDataFrame([("known",), ("idle",)], "account_id string")
    ranked = silver.rank_where_read(lines, known)
    expected = silver.rank_copies(silver.distinct_lines(lines)).withColumn("orphan", F.coalesce(F.col("acct") == "lost", F.lit(False)))
    assert spark_rows(ranked.withColumn("orphan", F.coalesce("orphan", F.lit(False))).select(expected.columns)) == spark_rows(expected)

    f = jobs.feeds(spark, small)
    L.build_silver(spark, f, scratch)
    stored = spark.read.parquet(f"{scratch}/silver/transaction_lines")
    assert 0 < stored.filter("line is not null").count() < stored.count() / 2
    assert stored.filter("line is null and (unique_copies > 0 and not kept or dup_copies > 0 and not dup_kept)").count() == 0


def test_csv_rows_that_are_surely_kept_are_not_judged(spark, small):
    from bankflow.plans import quality

    # Made-up accounts: (account, owner).
    excluded = [("twice", "ann"), (" twice ", "ann"), (None, "ann"), ("  ", "ann"), ("a1", "nobody"), ("a2", None)]
    kept = [("a3", "ann"), ("a4", " bob ")]
    accounts = spark.createDataFrame(excluded + kept, "account_id string, customer_ref string")
    owners = spark.createDataFrame([("ann",), ("bob",)], "customer_id string")
    assert spark_rows(quality.maybe_excluded(accounts, "account_id", owners)) == spark_rows(accounts.limit(len(excluded)))

    p = jobs.pipeline(spark, small)
    feed = p.feeds.accounts
    assert 0 < quality.maybe_excluded(feed, "account_id", p.customers).count() < feed.count() / 4
