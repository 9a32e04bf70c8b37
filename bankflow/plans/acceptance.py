"""Acceptance checks over the Gold tables, the report and the stream state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.plans import analytics as A

REPORT_KEYS = ("run_timestamp", "stage", "source_record_counts", "dq_issues")


def acceptance_checks(dim_customers: DataFrame, dim_accounts: DataFrame, fact: DataFrame, report: DataFrame,
                      balances: DataFrame, recent: DataFrame) -> DataFrame:
    """One row per check: check_name, observed value, passed."""

    def n(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    def row(name: str, observed: DataFrame, passed) -> DataFrame:
        return observed.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("observed")).withColumn(
            "passed", passed(F.col("observed")))

    smallest = n(dim_customers).unionByName(n(dim_accounts)).unionByName(n(fact)).agg(F.min("v").alias("v"))
    types = n(A.volume_by_type(fact))
    unlinked = A.unlinked_accounts(dim_accounts, dim_customers).select(F.col("unlinked_accounts").alias("v"))
    provinces = n(A.province_distribution(dim_accounts, dim_customers))
    present = [F.when(F.col(k).isNotNull(), 1).otherwise(0) for k in REPORT_KEYS if k in report.columns]
    keys = report.select(sum(present[1:], present[0]).alias("v"))
    flagged = fact.agg(F.count_if(F.col("dq_flag").isNotNull()).alias("v"),
                         F.count(F.lit(1)).alias("total"))
    stream_min = n(balances).unionByName(n(recent)).agg(F.min("v").alias("v"))
    total = F.col("total")
    flag_row = flagged.select(F.lit("flagged_within_total").alias("check_name"), F.col("v").cast("long").alias("observed"),
                              (F.col("v") <= total).alias("passed"))
    return (row("tables_non_empty", smallest, lambda o: o > 0)
            .unionByName(row("transaction_types", types, lambda o: o == 4))
            .unionByName(row("unlinked_accounts", unlinked, lambda o: o == 0))
            .unionByName(row("provinces", provinces, lambda o: o.between(1, 9)))
            .unionByName(row("report_keys", keys, lambda o: o == 4))
            .unionByName(flag_row)
            .unionByName(row("stream_tables_non_empty", stream_min, lambda o: o > 0)))
