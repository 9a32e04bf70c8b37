"""Each audit catches a fault planted in small Gold tables built here (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankflow.plans import analytics as A
from bankflow.plans import audits as V

CUST = ("customer_sk bigint, customer_id string, gender string, province string, income_band string, "
        "segment string, risk_score int, kyc_status string, age_band string")
ACCT = ("account_sk bigint, account_id string, customer_id string, account_type string, account_status string, "
        "open_date date, product_tier string, digital_channel string, credit_limit decimal(18,2), "
        "current_balance decimal(18,2), last_activity_date date")
FACT = ("transaction_sk bigint, transaction_id string, account_sk bigint, customer_sk bigint, transaction_date date, "
        "transaction_timestamp timestamp, transaction_type string, merchant_category string, "
        "merchant_subcategory string, amount decimal(18,2), currency string, channel string, province string, "
        "dq_flag string, ingestion_timestamp timestamp")


def tables(spark):
    d, ts = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 10, 0)
    cust = spark.createDataFrame([
        (1, "c1", "M", "Gauteng", "LOW", "MASS", 5, "VERIFIED", "26-35"),
        (2, "c2", "F", "Limpopo", "HIGH", "PRIVATE", 11, "PENDING", None),
    ], CUST)
    acct = spark.createDataFrame([
        (10, "a1", "c1", "SAVINGS", "ACTIVE", d, "BASIC", "APP", None, Decimal("1.00"), None),
        (11, "a2", "c9", "CREDIT", "ACTIVE", d, "GOLD", "APP", Decimal("5.00"), Decimal("-1.00"), d),
    ], ACCT)
    fact = spark.createDataFrame([
        (100, "t1", 10, 1, d, ts, "DEBIT", None, None, Decimal("2.00"), "ZAR", "APP", "Gauteng", None, ts),
        (100, "t2", 10, 1, d, ts, "DEBIT", None, None, Decimal("3.00"), "USD", "APP", "Limpopo", "BAD_FLAG", ts),
        (None, "t3", 99, 2, d, ts, "WIRE", None, None, Decimal("4.00"), "ZAR", "POS", None, None, ts),
    ], FACT)
    return cust, acct, fact


def test_key_audit_catches_repeats_and_nulls(spark):
    cust, acct, fact = tables(spark)
    out = {r["table_name"]: r for r in V.key_audit({"fact_transactions": (fact, "transaction_sk"),
                                                    "dim_accounts": (acct, "account_sk")}).collect()}
    assert (out["fact_transactions"]["null_keys"], out["fact_transactions"]["duplicate_keys"]) == (1, 1)
    assert (out["dim_accounts"]["null_keys"], out["dim_accounts"]["duplicate_keys"]) == (0, 0)


def test_foreign_key_audit_catches_unresolved(spark):
    cust, acct, fact = tables(spark)
    out = {r["relation"]: r["unresolved"] for r in V.foreign_key_audit(fact, acct, cust).collect()}
    assert out == {"fact_to_accounts": 1, "fact_to_customers": 0, "accounts_to_customers": 1}
    assert A.unlinked_accounts(acct, cust).first()[0] == 1


def test_contract_audit_catches_each_fault(spark):
    cust, acct, fact = tables(spark)
    bad_schema = fact.withColumn("amount", F.col("amount").cast("double"))
    out = {(r["table_name"], r["check_name"]): r["violations"] for r in V.contract_audit(
        {"dim_customers": cust, "dim_accounts": acct, "fact_transactions": bad_schema}).collect()}
    assert out[("fact_transactions", "schema")] == 1 and out[("dim_customers", "schema")] == 0
    assert out[("fact_transactions", "currency")] == 1
    assert out[("fact_transactions", "dq_flag")] == 1
    assert out[("fact_transactions", "domain:transaction_type")] == 1
    assert out[("fact_transactions", "not_null:transaction_sk")] == 1
    assert out[("dim_accounts", "domain:product_tier")] == 1
    assert out[("dim_customers", "risk_score")] == 1
    assert out[("dim_customers", "not_null:age_band")] == 1


def test_province_audit_counts_mismatches(spark):
    cust, acct, fact = tables(spark)
    r = V.province_audit(fact, cust).first()
    assert (r["compared"], r["mismatched"], r["missing"]) == (2, 1, 1)


def test_tolerance_check(spark):
    actual = spark.createDataFrame([("Gauteng", 100), ("Limpopo", 50), (None, 3)], "province string, n bigint")
    expected = spark.createDataFrame([("Gauteng", 104), ("Limpopo", 40), ("Free State", 1), (None, 3)],
                                     "province string, n bigint")
    out = {r["province"]: r["within"] for r in A.tolerance_check(actual, expected, "province", "n", 0.05).collect()}
    assert out == {"Gauteng": True, "Limpopo": False, "Free State": False, None: True}
