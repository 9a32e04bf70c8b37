"""Laws of the batch pipeline over the feed tables and over small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankflow import jobs
from bankflow.operators.ranking import dense_keys
from bankflow.operators.rules import RuleSet
from bankflow.plans import analytics as A
from bankflow.plans import quality as Q
from bankflow.plans.pipeline import Pipeline
from bankflow.plans.silver import clean_customers
from bankflow.sources.feeds import load_feed_tables


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_record_is_accounted_for(spark, request, which):
    rows = jobs.reconcile(spark, request.getfixturevalue(which)).collect()
    assert {r["source"] for r in rows} == {"customers", "accounts", "transactions"}
    assert all(r["balanced"] for r in rows), rows


def test_rule_decisions_cover_every_line(spark, odd):
    p = jobs.pipeline(spark, odd)
    lines = p.feeds.transactions.count()
    d = p.rule_decisions
    assert d.count() == lines
    assert d.filter("kept").count() == p.fact.count()
    assert d.filter("kept AND reason IS NOT NULL").count() == 0


def test_flag_summary_laws(spark, medium):
    r = jobs.flag_summary(spark, medium).first()
    assert r["clean_records"] + r["flagged_records"] == r["total_records"]
    assert sum(r["flag_counts"].values()) == r["flagged_records"]
    assert set(r["flag_counts"]) <= {"TYPE_MISMATCH", "DATE_FORMAT", "CURRENCY_VARIANT"}


def test_volume_by_type_sums_to_fact(spark, medium):
    p = jobs.pipeline(spark, medium)
    v = A.volume_by_type(p.fact).collect()
    assert sum(r["record_count"] for r in v) == p.fact.count()
    assert [r["transaction_type"] for r in v] == sorted(r["transaction_type"] for r in v)


def test_last_fifty_laws(spark, medium):
    p = jobs.pipeline(spark, medium)
    out = A.last_n_per_account(p.fact, p.dim_accounts, 50)
    per = {r["account_id"]: r["n"] for r in out.groupBy("account_id").agg(F.count("*").alias("n")).collect()}
    fact_per = {r["account_sk"]: r["n"] for r in p.fact.groupBy("account_sk").agg(F.count("*").alias("n")).collect()}
    assert max(per.values()) == 50
    assert sum(min(50, n) for n in fact_per.values()) == sum(per.values())


def test_gold_keys_are_unique_and_resolve(spark, medium):
    assert all(r["null_keys"] == 0 and r["duplicate_keys"] == 0 for r in jobs.audit_keys(spark, medium).collect())
    assert all(r["unresolved"] == 0 for r in jobs.audit_foreign_keys(spark, medium).collect())
    assert jobs.unlinked_accounts(spark, medium).first()[0] == 0


def test_changing_an_action_changes_the_output(spark, small):
    f = load_feed_tables(spark, small)
    default = Pipeline(spark, f)
    changed_rules = f.rules.withColumn(
        "action", F.when(F.col("issue_code") == "ORPHANED_ACCOUNT", "FLAGGED").otherwise(F.col("action")))
    changed = Pipeline(spark, f, rules=RuleSet.from_frame(changed_rules))
    orphans = default.rule_decisions.filter(F.col("reason") == "ORPHANED_ACCOUNT").count()
    assert orphans > 0
    assert changed.fact.count() == default.fact.count() + orphans
    assert changed.fact.filter(F.col("dq_flag") == "ORPHANED_ACCOUNT").filter(F.col("account_sk").isNull()).count() == orphans
    report = {r["issue_type"]: r["handling_action"] for r in Q.report_rows(changed).collect()}
    assert report["orphaned_transactions"] == "FLAGGED"


def test_survivor_does_not_depend_on_partitioning(spark):
    # Made-up customer rows for the test: two deliveries, verbatim repeats and a tie in the latest file.
    rows = [
        (" c1 ", "1", "A", "X", "1990-01-01", "m", "GP", "LOW", "MASS", "5", "VERIFIED", "SA", "customers_20250101_0000.csv"),
        ("c1", "1", "B", "X", "1990-01-01", "F", "GP", "LOW", "MASS", "7", "FAILED", "SA", "customers_20250102_0001.csv"),
        ("c1", "1", "C", "X", "1990-01-01", "F", "GP", "LOW", "MASS", "8", "PENDING", "SA", "customers_20250102_0001.csv"),
        ("c1", "1", "C", "X", "1990-01-01", "F", "GP", "LOW", "MASS", "8", "PENDING", "SA", "customers_20250102_0001.csv"),
        ("   ", "2", "D", None, "bad", "x", "??", "LOW", "MASS", "", "VERIFIED", None, "customers_20250101_0000.csv"),
    ]
    schema = ("customer_id string, id_number string, first_name string, last_name string, dob string, gender string, "
              "province string, income_band string, segment string, risk_score string, kyc_status string, "
              "product_flags string, source_file string")
    df = spark.createDataFrame(rows, schema)
    ts = dt.datetime(2026, 3, 20, 14, 30, tzinfo=dt.timezone.utc)
    results = set()
    for n in (1, 3, 7):
        out = clean_customers(df.repartition(n), ts).collect()
        results.add(tuple(tuple(r) for r in out))
    assert len(results) == 1
    (row,) = results.pop()
    assert row[0] == "c1" and row[2] == "C" and row[9] == 8 and row[10] == "PENDING"


def test_dense_keys_are_one_to_n(spark):
    df = spark.createDataFrame([(f"k{i:05d}",) for i in range(997)] + [("",), ("zz",), ("k00001",)], "k string")
    out = dense_keys(spark, df, "k", "sk", partitions=7).orderBy("k").collect()
    assert [r["sk"] for r in out] == list(range(1, 1000))
    assert out[0]["k"] == ""


def test_accounts_upsert_equals_latest_delivery(spark, medium):
    snap = jobs.accounts_upsert(spark, medium)
    latest = jobs.clean_accounts(spark, medium)
    assert snap.count() == latest.count()
    joined = snap.join(latest.select("account_id", F.col("current_balance").alias("b")), "account_id")
    assert joined.filter(~F.col("current_balance").eqNullSafe(F.col("b"))).count() == 0


def test_approximate_answers_are_close(spark, medium):
    exact = {r[0]: r[1] for r in jobs.province_distribution(spark, medium).collect()}
    approx = {r[0]: r[1] for r in jobs.province_distribution_approx(spark, medium).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    fact = jobs.fact_transactions(spark, medium)
    for r in jobs.amount_percentiles_by_type(spark, medium).collect():
        amounts = sorted(float(x[0]) for x in fact.filter(F.col("transaction_type") == r["transaction_type"])
                         .select("amount").collect())
        n = len(amounts)
        assert n == r["rows"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = amounts.index(r[col])
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_report_counts(spark, medium):
    rows = {r["issue_type"]: r for r in jobs.dq_report(spark, medium).collect()}
    dups = jobs.duplicates(spark, medium).agg(F.sum("removed")).first()[0]
    assert rows["duplicate_transactions"]["records_affected"] == dups
    assert rows["orphaned_transactions"]["records_affected"] == jobs.orphans(spark, medium).count()
    assert rows["amount_type_mismatch"]["records_affected"] == jobs.type_mismatch(spark, medium).count()
    assert rows["currency_variants"]["records_affected"] == jobs.currency_variants(spark, medium).count()
    assert all(r["records_affected"] > 0 for r in rows.values())
    assert rows["null_account_id"]["percentage_of_total"] <= Decimal("100")


def test_repeat_rows_in_blocks(spark):
    from bankflow.operators.ranking import repeat_rows

    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 5), ("d", 10001)], "k string, n long")
    got = {r["k"]: r["c"] for r in repeat_rows(df, "n", chunk=7).groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert got == {"b": 1, "c": 5, "d": 10001}


def test_date_formats_come_from_the_rules(spark, small):
    f = load_feed_tables(spark, small)
    only_iso = f.rules.withColumn(
        "params", F.when((F.col("issue_code") == "DATE_FORMAT") & (F.col("field") == "transaction_date"),
                         "formats=yyyy-MM-dd").otherwise(F.col("params")))
    default = Pipeline(spark, f)
    strict = Pipeline(spark, f, rules=RuleSet.from_frame(only_iso))
    repaired = default.fact.filter(F.col("dq_flag") == "DATE_FORMAT").count()
    assert repaired > 0
    excluded = strict.rule_decisions.filter(F.col("reason") == "DATE_FORMAT").count()
    assert excluded >= repaired
    assert strict.fact.filter(F.col("dq_flag") == "DATE_FORMAT").count() == 0


def test_report_document_shape(spark, small):
    doc = jobs.dq_report_document(spark, small)
    assert doc.columns == ["$schema", "run_timestamp", "stage", "source_record_counts", "dq_issues",
                           "gold_layer_record_counts", "execution_duration_seconds"]
    r = doc.first()
    assert r["run_timestamp"] == "2026-03-20T14:30:00Z" and r["stage"] == "2"
    issues = {i["issue_type"]: i["records_affected"] for i in r["dq_issues"]}
    rows = {x["issue_type"]: x["records_affected"] for x in jobs.dq_report(spark, small).collect()}
    assert issues == rows
    assert r["gold_layer_record_counts"]["fact_transactions"] == jobs.fact_transactions(spark, small).count()


def test_clean_transactions_have_the_published_columns(spark, small):
    assert jobs.clean_transactions(spark, small).columns == [
        "transaction_id", "account_id", "transaction_date", "transaction_timestamp", "transaction_type", "merchant_category",
        "merchant_subcategory", "amount", "currency", "channel", "location_province", "location_city", "latitude", "longitude",
        "device_id", "session_id", "retry_flag", "source_file", "issues"]
