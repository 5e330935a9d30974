"""Repair of transactions that were loaded before their account was enrolled.

Such a transaction points to the Unknown product member, and its fact row no longer
names the account. The source rows still do, so facts and source rows are matched by
value. The same delivery may have come again after the enrollment and been stored on
the account itself; those copies are matched one to one and the older ones removed.

Matching works on counts per group of equal facts. Groups are small tables, and the
facts meet them in joins that stay balanced when one group holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import MONEY
from tellerflow.operators.dimensions import unknown_product_key
from tellerflow.operators.facts import FACT_TRANSACTION_COLUMNS
from tellerflow.operators.joins import join_counted
from tellerflow.operators.ranking import with_global_rank
from tellerflow.plans.analytics import real_accounts

RELINK_COLUMNS = ("client_number", "account_number", "date_key", "transaction_type", "channel", "amount", "action")


def _alike() -> Column:
    """What equal transactions of a client share, whatever their account: NULL text as '', NULL amount as 0."""
    return F.struct(
        "client_number",
        "date_key",
        F.coalesce("transaction_type", F.lit("")).alias("transaction_type"),
        F.coalesce("channel", F.lit("")).alias("channel"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
    )


def relink_unknown_accounts(
    source_transactions: DataFrame, dim_client: DataFrame, dim_product: DataFrame, fact_transaction: DataFrame
) -> DataFrame:
    """The facts on the Unknown member whose account is now known, each with its ``action``.

    ``source_transactions`` are typed transactions that still name their account. An
    account is known when all source rows equal to a fact name it and the dimension holds
    it. Of k equal facts, with m equal ones already on the account, the min(k, m) with the
    smallest keys are ``removed`` and the others ``moved``. Facts without a date are left
    alone. The result carries ``transaction_key`` and the new ``product_key`` as well.
    """
    clients = dim_client.select("client_key", "client_number")
    dated = fact_transaction.filter(F.col("date_key").isNotNull()).join(clients, "client_key")
    dated = dated.withColumn("_alike", _alike())
    unknown = unknown_product_key(dim_product)
    orphans = with_global_rank(dated.filter(F.col("product_key") == unknown), ["_alike", "transaction_key"], "_position")
    groups = orphans.groupBy("_alike").agg(F.count(F.lit(1)).alias("_facts"), F.min("_position").alias("_first")).checkpoint()

    account = F.coalesce("account_number", F.lit(""))
    named = (
        source_transactions.withColumn("_alike", _alike())
        .join(groups.select("_alike"), "_alike", "left_semi")
        .groupBy("_alike")
        .agg(F.min(account).alias("account_number"), F.max(account).alias("_other"))
        .filter(F.col("account_number") == F.col("_other"))
    )
    accounts = real_accounts(dim_product).select("account_number", F.col("product_key").alias("_account_key"))
    known = groups.join(named, "_alike").join(accounts, "account_number").checkpoint()

    target = F.struct(F.col("_alike").alias("alike"), F.col("_account_key").alias("product_key"))
    standing = (
        dated.withColumn("_account_key", F.col("product_key"))
        .withColumn("_target", target)
        .join(known.select(target.alias("_target")), "_target", "left_semi")
        .groupBy("_alike")
        .agg(F.count(F.lit(1)).alias("_standing"))
    )
    known = known.join(standing, "_alike", "left").drop("_other").checkpoint()

    repeated = F.col("_position") - F.col("_first") < F.coalesce("_standing", F.lit(0))
    handled = join_counted(orphans, known, "_alike", "_facts").filter(F.col("_account_key").isNotNull())
    return handled.select(
        "transaction_key",
        F.col("_account_key").alias("product_key"),
        *RELINK_COLUMNS[:-1],
        F.when(repeated, F.lit("removed")).otherwise(F.lit("moved")).alias("action"),
    )


def repaired_transactions(fact_transaction: DataFrame, handled: DataFrame) -> DataFrame:
    """The fact table after the repair: moved facts on their account with their old key, removed ones gone."""
    changes = handled.select("transaction_key", F.col("product_key").alias("_account_key"), "action")
    return (
        fact_transaction.join(changes, "transaction_key", "left")
        .filter(F.col("action").isNull() | (F.col("action") == F.lit("moved")))
        .withColumn("product_key", F.coalesce("_account_key", "product_key"))
        .select(*FACT_TRANSACTION_COLUMNS)
    )
