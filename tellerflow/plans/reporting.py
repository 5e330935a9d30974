"""Tables that reporting tools read: one row per client, and one per account and month.

Both are built so that facts move once. Transactions are summed per client and
account, or per account and month, before anything is joined or ordered; windows
then run over those sums, whose number per key is bounded by accounts or months and
not by how busy a client or an account is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.columns import MONEY_SUM, key_to_date
from tellerflow.operators.ranking import with_global_rank
from tellerflow.plans.analytics import as_of_column, lifecycle_segment, real_accounts, value_tier

NOTHING = Decimal("0.00")


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(NOTHING)).cast(MONEY_SUM)


def monthly_account_snapshot(fact_transaction: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Month-end state of every real account that ever transacted, quiet months included.

    Runs from the month of an account's first transaction to the latest month with any
    transaction. ``net_to_date`` is the running sum of all amounts; a NULL amount counts
    as a transaction of 0. Facts without a date belong to no month and are left out.

    Only months with transactions are summed. Each then fills the quiet months up to the
    account's next one, which saves a join with a calendar grid.
    """
    amount = F.col("amount")
    monthly = (
        fact_transaction.filter(F.col("date_key").isNotNull())
        .groupBy("product_key", F.trunc(key_to_date("date_key"), "month").alias("_active"))
        .agg(
            F.count(F.lit(1)).alias("_count"),
            _or_zero(F.sum(F.when(amount > 0, amount))).alias("_in"),
            _or_zero(F.sum(F.when(amount < 0, amount))).alias("_out"),
        )
        .join(real_accounts(dim_product).select("product_key", "account_number"), "product_key")
    )
    months = Window.partitionBy("product_key").orderBy("_active")
    last_month = F.trunc(as_of_column(fact_transaction), "month")
    until = F.coalesce(F.add_months(F.lead("_active").over(months), -1), last_month)
    filled = monthly.select(
        "*",
        F.sum(F.col("_in") + F.col("_out")).over(months).cast(MONEY_SUM).alias("net_to_date"),
        until.alias("_until"),
    ).withColumn("month", F.explode(F.expr("sequence(_active, _until, interval 1 month)")))
    active = F.col("month") == F.col("_active")
    return filled.select(
        "account_number",
        "month",
        F.when(active, F.col("_count")).otherwise(F.lit(0)).cast("long").alias("transaction_count"),
        _or_zero(F.when(active, F.col("_in"))).alias("money_in"),
        _or_zero(F.when(active, F.col("_out"))).alias("money_out"),
        "net_to_date",
    )


def _transaction_measures(fact_transaction: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per client: product types held, transaction count, values and last date.

    Summed per account first, then per product type, so that distinct types are counted
    without keeping a set per client.
    """
    per_account = fact_transaction.groupBy("client_key", "product_key").agg(
        F.count(F.lit(1)).alias("_count"),
        F.sum("amount").alias("_value"),
        F.sum(F.abs("amount")).alias("_activity"),
        F.max("date_key").alias("last_key"),
    )

    def total() -> list[Column]:
        return [F.sum(c).alias(c) for c in ("_count", "_value", "_activity")] + [F.max("last_key").alias("last_key")]

    types = real_accounts(dim_product).select("product_key", "product_type")
    per_type = per_account.join(types, "product_key", "left").groupBy("client_key", "product_type").agg(*total())
    return per_type.groupBy("client_key").agg(F.count("product_type").alias("_types"), *total())


def client_overview(
    dim_client: DataFrame, dim_product: DataFrame, fact_transaction: DataFrame, fact_interaction: DataFrame
) -> DataFrame:
    """One row per client: holdings, transaction value, engagement, value tier and lifecycle segment.

    Clients without activity are included with zeros. Product types count real accounts
    only; everything else counts transactions on the Unknown member too.
    """
    contacts = fact_interaction.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("_contacts"),
        F.count_if(F.col("resolved_flag") == F.lit("Y")).alias("_resolved"),
        F.max("date_key").alias("_last_contact"),
    )
    measured = (
        dim_client.select("client_key", "client_number", "province", "signup_date_key")
        .join(_transaction_measures(fact_transaction, dim_product), "client_key", "left")
        .join(contacts, "client_key", "left")
        .withColumn("total_activity", _or_zero(F.col("_activity")))
    )
    ranked = with_global_rank(measured, ["total_activity", "client_key"], "_rank")
    clients = dim_client.agg(F.count(F.lit(1))).scalar()

    def count(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("long")

    return ranked.select(
        "client_number",
        "province",
        count("_types").alias("product_types"),
        count("_count").alias("transaction_count"),
        _or_zero(F.col("_value")).alias("total_value"),
        "total_activity",
        key_to_date("last_key").alias("last_transaction_date"),
        count("_contacts").alias("interaction_count"),
        count("_resolved").alias("resolved_interactions"),
        key_to_date("_last_contact").alias("last_interaction_date"),
        value_tier("_rank", clients).alias("value_tier"),
        lifecycle_segment(as_of_column(fact_transaction)).alias("lifecycle_segment"),
    )
