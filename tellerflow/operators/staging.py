"""Silver layer: the flat extract split into one table per entity.

Rows are routed by event type, trimmed and compared ignoring case. Values stay
raw text; typing and cleansing happen on the way to gold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import ENROLLMENT, INTERACTION, TRANSACTION, event_kind, trimmed
from tellerflow.sources.extract import CLIENT_ATTRIBUTES

STG_PRODUCT_COLUMNS = (
    "account_number",
    "client_number",
    "product_type",
    "account_status",
    "credit_limit",
    "loan_amount",
    "account_balance",
)
STG_TRANSACTION_COLUMNS = (
    "client_number",
    "account_number",
    "event_date",
    "product_type",
    "channel",
    "transaction_type",
    "amount",
)
STG_INTERACTION_COLUMNS = ("client_number", "event_date", "channel", "interaction_type", "resolved_flag")

SILVER_TABLES = ("stg_client", "stg_product", "stg_transaction", "stg_interaction")


def stage_clients(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per trimmed client number (and ``by``); each attribute independently the greatest raw value.

    Strings compare by code point; NULLs are skipped. The result may mix values
    from different rows, as the warehouse has always done. The grouping
    aggregates partially on each task, so a client on a third of the rows
    still shuffles only one row per task.
    """
    keyed = raw.withColumn("_client", trimmed("client_number")).filter(
        F.col("_client").isNotNull() & (F.col("_client") != F.lit(""))
    )
    return keyed.groupBy(*by, F.col("_client").alias("client_number")).agg(
        *[F.max(c).alias(c) for c in CLIENT_ATTRIBUTES]
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Enrollment rows as raw text, repeats kept; the enrollment date is dropped."""
    return raw.filter(event_kind("event_type") == F.lit(ENROLLMENT)).select(*STG_PRODUCT_COLUMNS)


def stage_transactions(raw: DataFrame) -> DataFrame:
    return raw.filter(event_kind("event_type") == F.lit(TRANSACTION)).select(*STG_TRANSACTION_COLUMNS)


def stage_interactions(raw: DataFrame) -> DataFrame:
    return raw.filter(event_kind("event_type") == F.lit(INTERACTION)).select(*STG_INTERACTION_COLUMNS)


def stage_all(raw: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables by name."""
    return {
        "stg_client": stage_clients(raw),
        "stg_product": stage_products(raw),
        "stg_transaction": stage_transactions(raw),
        "stg_interaction": stage_interactions(raw),
    }


__all__ = [
    "SILVER_TABLES",
    "stage_all",
    "stage_clients",
    "stage_interactions",
    "stage_products",
    "stage_transactions",
]
