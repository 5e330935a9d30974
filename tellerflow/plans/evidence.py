"""What is known about each unusual transaction: its case, the account's habits, the client's reports.

An account's past is summed up per day before it is ordered, so the running totals of an
account have at most a row for each day and channel, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.operators.joins import join_counted
from tellerflow.plans.analytics import unusual_transactions

CONFIRMED = "Confirmed"
FRAUD_REPORT = "Fraud Report"
EVIDENCE_COLUMNS = (
    "transaction_key", "client_number", "account_number", "date_key", "channel", "amount",
    "case_outcome", "earlier_channel_uses", "earlier_confirmed_cases", "fraud_report_date_key",
)


def account_past(fact_transaction: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Per account, channel and day: ``_day`` of the three, its ``_rows``, and the two counts of earlier days.

    Transactions of the same day don't count as earlier, nor do those without a date.
    """
    day = ("product_key", "channel", "date_key")
    dated = fact_transaction.filter(F.col("date_key").isNotNull())
    confirmed = fraud_labels.filter(F.col("outcome") == CONFIRMED).select("transaction_key")
    uses = dated.select(*day, F.lit(1).alias("_use"), F.lit(0).alias("_case"))
    cases = dated.join(confirmed, "transaction_key").select(*day, F.lit(0).alias("_use"), F.lit(1).alias("_case"))
    days = uses.unionByName(cases).groupBy(*day).agg(F.sum("_use").alias("_rows"), F.sum("_case").alias("_cases"))
    account = Window.partitionBy("product_key").orderBy("date_key").rangeBetween(Window.unboundedPreceding, -1)
    channel = Window.partitionBy("product_key", "channel").orderBy("date_key").rangeBetween(Window.unboundedPreceding, -1)
    return days.select(
        F.struct(*day).alias("_day"),
        "_rows",
        F.coalesce(F.sum("_cases").over(account), F.lit(0)).alias("earlier_confirmed_cases"),
        F.coalesce(F.sum("_rows").over(channel), F.lit(0)).alias("earlier_channel_uses"),
    )


def fraud_evidence(
    fact_transaction: DataFrame,
    dim_product: DataFrame,
    dim_client: DataFrame,
    fact_interaction: DataFrame,
    fraud_labels: DataFrame,
) -> DataFrame:
    """One row per unusual transaction, with what investigators need to judge it.

    Counts are 0 and dates NULL where nothing is known, also for transactions without a date.
    """
    keep = ("transaction_key", "client_key", "channel")
    flagged = unusual_transactions(fact_transaction, dim_product, keep=keep)
    flagged = flagged.withColumn("_day", F.struct("product_key", "channel", "date_key")).checkpoint()

    days = flagged.groupBy("_day").agg(F.count(F.lit(1)).alias("_flagged"))
    past = days.join(account_past(fact_transaction, fraud_labels).drop("_rows"), "_day", "left").checkpoint()

    reports = (
        fact_interaction.filter((F.col("interaction_type") == FRAUD_REPORT) & F.col("date_key").isNotNull())
        .groupBy("client_key")
        .agg(F.collect_set("date_key").alias("_reported"))  # at most one entry for each day
    )
    clients = (
        flagged.groupBy("client_key")
        .agg(F.count(F.lit(1)).alias("_of_client"))
        .join(dim_client.select("client_key", "client_number"), "client_key", "left")
        .join(reports, "client_key", "left")
        .checkpoint()
    )
    outcomes = fraud_labels.select("transaction_key", F.col("outcome").alias("case_outcome"))
    known = join_counted(join_counted(flagged, past, "_day", "_flagged"), clients, "client_key", "_of_client")
    later = F.filter("_reported", lambda reported: reported >= F.col("date_key"))
    return (
        known.join(outcomes, "transaction_key", "left")
        .withColumn("fraud_report_date_key", F.array_min(later))
        .fillna(0, ["earlier_channel_uses", "earlier_confirmed_cases"])
        .select(*EVIDENCE_COLUMNS)
    )
