"""Estimated and heavy-hitter results against exact counts, on rows built for the test."""

from pyspark.sql import functions as F

from tellerflow.operators import profiling
from tellerflow.plans import analytics


def test_distinct_clients_are_estimated_within_three_percent(spark):
    number = (F.col("id") % 5000).cast("string")
    raw = spark.range(20000).select(
        F.lit("Transaction").alias("event_type"),
        F.concat(F.lit(" CL"), number).alias("client_number"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("AC"), number)).alias("account_number"),
    )
    (row,) = profiling.approx_distinct_clients(raw).collect()
    assert abs(row.approx_clients - 5000) <= 150
    assert abs(row.approx_accounts - 2500) <= 75


def test_heavy_accounts_hold_more_than_the_share(spark):
    # of 1000 rows, account 1 has 500, account 2 has 10 (exactly the share) and account 3 has 11
    key = F.when(F.col("id") < 500, 1).when(F.col("id") < 510, 2).when(F.col("id") < 521, 3).otherwise(F.col("id"))
    facts = spark.range(1000).select(key.alias("product_key"))
    products = spark.range(1, 1000).select(F.col("id").alias("product_key"), F.concat(F.lit("AC"), "id").alias("account_number"))
    got = [tuple(r) for r in analytics.approx_heavy_accounts(facts, products).collect()]
    assert got == [("AC1", 500), ("AC3", 11)]
