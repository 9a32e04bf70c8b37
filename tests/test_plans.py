"""Plan properties that matter at scale: no Python in the plan, no single-partition steps over whole tables."""

import pytest

from bankflow import jobs

WHOLE_TABLE_JOBS = ["clean_transactions", "fact_transactions", "rule_decisions", "clean_customers", "clean_accounts",
                    "dim_accounts", "account_activity", "last_50_per_account", "stream_clean", "quarantine"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", WHOLE_TABLE_JOBS)
def test_no_python_and_no_single_partition(spark, small, job):
    plan = plan_of(getattr(jobs, job)(spark, small))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(jobs.risk_scores(spark, small))
    assert "ReadSchema: struct<risk_score:string>" in plan


def test_top_fifty_is_a_group_limit(spark, small):
    assert "WindowGroupLimit" in plan_of(jobs.last_50_per_account(spark, small))
