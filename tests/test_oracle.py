"""Jobs compared with independent DuckDB statements of what they return."""

import pytest

from bankflow import jobs, oracle
from tests.helpers import duckdb_rows, spark_rows

CASES = [
    ("risk_scores", oracle.RISK_SCORE_SPELLINGS),
    ("mobile_numbers", oracle.MOBILE_NUMBER_SPELLINGS),
    ("clean_customers", oracle.CLEAN_CUSTOMERS),
    ("clean_accounts", oracle.CLEAN_ACCOUNTS),
    ("dim_customers", oracle.DIM_CUSTOMERS),
    ("province_distribution", oracle.PROVINCE_DISTRIBUTION),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


TXN_CASES = [("fact_transactions", oracle.FACT_TRANSACTIONS), ("volume_by_type", oracle.VOLUME_BY_TYPE)]


@pytest.mark.parametrize("job,sql", TXN_CASES, ids=[c[0] for c in TXN_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_transaction_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_rule_reasons_match_reference_sql(spark, request, which):
    from pyspark.sql import functions as F

    folder = request.getfixturevalue(which)
    d = jobs.rule_decisions(spark, folder).groupBy("reason", "dq_flag").agg(F.count(F.lit(1)).alias("n"))
    assert spark_rows(d) == duckdb_rows(folder, oracle.RULE_REASONS)


PROFILE_CASES = [
    ("province_spellings", oracle.PROVINCE_SPELLINGS),
    ("currency_spellings", oracle.CURRENCY_SPELLINGS),
    ("coordinates", oracle.COORDINATE_SPELLINGS),
    ("code_spellings", oracle.CODE_SPELLINGS),
    ("domain_violations", oracle.DOMAIN_VIOLATIONS),
    ("date_forms", oracle.DATE_SPELLINGS),
    ("date_format_counts", oracle.DATE_FORMAT_COUNTS),
    ("hash_keys", oracle.HASH_KEYS),
    ("daily_volume", oracle.DAILY_VOLUME),
    ("account_activity", oracle.ACCOUNT_ACTIVITY),
    ("merchant_category_spend", oracle.MERCHANT_CATEGORY_SPEND),
    ("flagged_vs_clean", oracle.FLAGGED_VS_CLEAN),
    ("last_50_per_account", oracle.LAST_50_PER_ACCOUNT),
]


@pytest.mark.parametrize("job,sql", PROFILE_CASES, ids=[c[0] for c in PROFILE_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_profiles_and_reports_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


QUALITY_CASES = [
    ("null_required", oracle.NULL_REQUIRED_COUNTS),
    ("money_conversion", oracle.MONEY_CONVERSION),
    ("file_manifest", oracle.FILE_MANIFEST),
    ("orphans", oracle.ORPHANS),
    ("duplicates", oracle.DUPLICATES),
    ("type_mismatch", oracle.TYPE_MISMATCHES),
    ("currency_variants", oracle.CURRENCY_VARIANTS),
    ("account_customer_link", oracle.ACCOUNT_CUSTOMER_LINK),
    ("dim_accounts", oracle.DIM_ACCOUNTS),
    ("channel_mix_by_province", oracle.CHANNEL_MIX),
]


@pytest.mark.parametrize("job,sql", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quality_views_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


STREAM_AND_WIDE_CASES = [
    ("stream_clean", oracle.STREAM_CLEAN),
    ("stream_known_events", oracle.STREAM_KNOWN_EVENTS),
    ("stream_latency", oracle.STREAM_LATENCY),
    ("stream_late_events", oracle.STREAM_LATE_EVENTS),
    ("validity_flags", oracle.VALIDITY_FLAGS),
    ("wide_counts", oracle.WIDE_COUNTS),
    ("dense_keys", oracle.DENSE_KEYS),
]


@pytest.mark.parametrize("job,sql", STREAM_AND_WIDE_CASES, ids=[c[0] for c in STREAM_AND_WIDE_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_stream_and_wide_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


LINE_CASES = [("clean_transactions", oracle.CLEAN_TRANSACTIONS), ("rule_decisions", oracle.RULE_DECISIONS)]


@pytest.mark.parametrize("job,sql", LINE_CASES, ids=[c[0] for c in LINE_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_line_decisions_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


DIMENSION_CASES = [
    ("dim_customers_wide", oracle.DIM_CUSTOMERS_WIDE),
    ("dim_accounts_wide", oracle.DIM_ACCOUNTS_WIDE),
    ("ages_calendar", oracle.AGE_BAND_CALENDAR),
    ("ages_contract", oracle.AGE_BAND_CONTRACT),
    ("enrich_transactions", oracle.ENRICH_TRANSACTIONS),
    ("unlinked_accounts", oracle.UNLINKED_ACCOUNTS),
]


@pytest.mark.parametrize("job,sql", DIMENSION_CASES, ids=[c[0] for c in DIMENSION_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_dimensions_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


AUDIT_CASES = [
    ("schema_drift", oracle.SCHEMA_DRIFT),
    ("line_timestamps", oracle.LINE_TIMESTAMPS),
    ("audit_keys", oracle.KEY_AUDIT),
    ("audit_foreign_keys", oracle.FOREIGN_KEY_AUDIT),
    ("audit_province", oracle.PROVINCE_AUDIT),
    ("reconcile", oracle.RECONCILE),
    ("silver_build", oracle.SILVER_COUNTS),
    ("gold_build", oracle.GOLD_COUNTS),
]


@pytest.mark.parametrize("job,sql", AUDIT_CASES, ids=[c[0] for c in AUDIT_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_audits_and_builds_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


LAST_CASES = [
    ("fact_transactions_wide", oracle.FACT_TRANSACTIONS_WIDE),
    ("gold_build_wide", oracle.GOLD_WIDE_COUNTS),
    ("accounts_upsert", oracle.ACCOUNTS_UPSERT),
    ("table_row_counts", oracle.TABLE_ROW_COUNTS),
    ("dq_report", oracle.DQ_REPORT),
]


@pytest.mark.parametrize("job,sql", LAST_CASES, ids=[c[0] for c in LAST_CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_wide_fact_and_reports_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_segment_activity_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_rows(jobs.segment_activity(spark, folder)) == duckdb_rows(folder, oracle.SEGMENT_ACTIVITY)


@pytest.mark.parametrize("job,sql", [("flag_summary", oracle.FLAG_SUMMARY), ("quarantine", oracle.QUARANTINE)],
                         ids=["flag_summary", "quarantine"])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_summary_and_quarantine_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    want = duckdb_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_contract_audit_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_rows(jobs.audit_contract(spark, folder)) == duckdb_rows(folder, oracle.CONTRACT_AUDIT)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_quarantine_by_reason_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_rows(jobs.quarantine_by_reason(spark, folder)) == duckdb_rows(folder, oracle.QUARANTINE_BY_REASON)


STORED_CASES = [
    ("customer_history", oracle.CUSTOMER_HISTORY),
    ("account_statement", oracle.ACCOUNT_STATEMENT),
    ("large_payouts", oracle.LARGE_PAYOUTS),
    ("monthly_balances", oracle.MONTHLY_BALANCES),
    ("customer_features", oracle.CUSTOMER_FEATURES),
    ("fact_backfill", oracle.FACT_BACKFILL),
    ("schema_drift_report", oracle.SCHEMA_DRIFT_REPORT),
]


@pytest.mark.parametrize("job,sql", STORED_CASES, ids=[c[0] for c in STORED_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_histories_and_stored_facts_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(getattr(jobs, job)(spark, folder))
    assert got == duckdb_rows(folder, sql)
