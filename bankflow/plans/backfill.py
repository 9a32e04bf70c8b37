"""Rebuilding one period of the stored fact after a change of rules.

The fact, the rejected transactions and the decided lines behind both are split by
transaction date.  A rebuild reads the lines of its period only, decides them by the new
rules, and replaces the period's partitions; the files of other dates stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators.partitions import replace_partitions
from bankflow.operators.ranking import repeat_rows
from bankflow.operators.rules import RuleSet
from bankflow.plans.pipeline import Pipeline
from bankflow.plans.silver import annotate_transactions, date_formats, line_decisions, repaired_currency
from bankflow.session import packing

BY = "transaction_date"
#: What the rules decided about a line; everything else on it is as delivered, typed or looked up.
DECISIONS = ("unique_copies", "dup_copies", "issues", "kept", "reason", "dq_flag", "dup_issues", "dup_kept", "dup_reason", "dup_flag")


class DatedFact:
    """The fact (``gold/fact_transactions``), its rejected transactions (``bronze/rejected_transactions``)
    and the decided lines (``silver/dated_lines``) below ``root``, each split by date."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self._path(table))

    def fact(self) -> DataFrame:
        return self._read("gold/fact_transactions")

    def rejected(self) -> DataFrame:
        return self._read("bronze/rejected_transactions")

    @staticmethod
    def _results(p: Pipeline) -> dict[str, DataFrame]:
        lines = p.annotated_lines.withColumn("record_key", F.trim("transaction_id"))
        out = line_decisions(lines, ["source_file", "record_key", "line", "txn_date"]).filter("not kept")
        return {
            "gold/fact_transactions": p.fact,
            "bronze/rejected_transactions": repeat_rows(out, "n").select(
                "source_file", "record_key", "reason", F.col("line").alias("raw_record"), F.col("txn_date").alias(BY)),
        }

    def build(self, p: Pipeline) -> None:
        """Write all dates by the rules of ``p``."""
        def write(table: str, df: DataFrame) -> None:
            df.write.format(self.fmt).mode("overwrite").options(**packing(self.fmt)).partitionBy(BY).save(self._path(table))

        # The stored lines lie together by date, and so does what is made of them.
        write("silver/dated_lines", p.lines_by_day.withColumn(BY, F.col("txn_date")))
        for table, df in self._results(self._decided(p.rules, self._read("silver/dated_lines"), p)).items():
            write(table, df)

    def _decided(self, rules: RuleSet, lines: DataFrame, p: Pipeline | None = None) -> Pipeline:
        run = {"run_ts": p.run_ts, "as_of": p.as_of} if p else {}
        return Pipeline(self.spark, None, rules=rules, lines=lines.drop(BY), **run)

    def rebuild(self, rules: RuleSet, built_by: RuleSet, first: dt.date, last: dt.date) -> None:
        """Replace the dates from ``first`` to ``last`` by what ``rules`` make of them.

        ``built_by`` are the rules of the last build.  Rules that read dates otherwise would move
        transactions between dates inside and outside the period, so they need a whole build.
        """
        if date_formats(rules) != date_formats(built_by):
            raise ValueError("rules with other date formats need a whole build")
        period = F.col(BY).between(F.lit(first), F.lit(last))
        lines = self._read("silver/dated_lines").filter(period)
        touched = [r[0] for r in lines.select(BY).distinct().collect()]
        decided = annotate_transactions(lines.drop(*DECISIONS).withColumn("currency", repaired_currency(rules)), rules)
        for table, df in self._results(self._decided(rules, decided)).items():
            replace_partitions(self.spark, self._path(table), df, BY, touched, self.fmt)


def per_date(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows, amount and flagged rows of each date, and whether it lies in the rebuilt period."""
    return fact.groupBy(BY).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"), F.count("dq_flag").alias("flagged"),
    ).withColumn("rebuilt", F.coalesce(F.col(BY).between(F.lit(first), F.lit(last)), F.lit(False)))
