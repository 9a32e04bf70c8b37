"""Groups of customers who share contact details or devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.operators.components import connected_components
from bankflow.session import stored


def linked_customers(spark: SparkSession, dim_customers: DataFrame, dim_accounts: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Every customer with the group of customers linked to them, directly or through others.

    ``details`` maps a kind, such as a mobile number, to a table of account_id and value.
    Owners of accounts with the same value of one kind are linked; null and blank values
    link nobody.  A group is named after its least customer_id.

    All customers with a value are linked to the least of them and not to each other, so a
    value that very many share gives one link per customer.
    """
    owned = dim_accounts.select("account_id", "customer_id")
    values = None
    for kind, table in details.items():
        one = table.select("account_id", F.lit(kind).alias("kind"), "value").filter(F.col("value").rlike(r"\S")).distinct()
        values = one if values is None else values.unionByName(one)
    holders = stored(spark, values.join(owned, "account_id").select("kind", "value", "customer_id").distinct(), "detail-holders")
    least = holders.groupBy("kind", "value").agg(F.min("customer_id").alias("v"))
    links = holders.join(least, ["kind", "value"]).select(F.col("customer_id").alias("u"), "v").filter("u <> v")
    groups = connected_components(spark, links).select(F.col("node").alias("customer_id"), "component")

    accounts = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    members = dim_customers.select("customer_id").join(groups, "customer_id", "left").join(accounts, "customer_id", "left")
    members = stored(spark, members.select("customer_id", F.coalesce("component", "customer_id").alias("group_id"), "accounts"), "group-members")
    sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_customers"), F.coalesce(F.sum("accounts"), F.lit(0)).alias("group_accounts"))
    return members.select("customer_id", "group_id").join(sizes, "group_id").select("customer_id", "group_id", "group_customers", "group_accounts")
