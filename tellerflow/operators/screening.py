"""Checks of raw deliveries before they are loaded.

A delivery is judged row by row against the rules that the warehouse will hold it
to: keys present, one version per account, dates inside the calendar, texts within
their lengths. All rules are evaluated in one pass, so a row carries every rule
that it breaks and not just the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import ENROLLMENT, INTERACTION, TRANSACTION, clean, event_kind, valid_date
from tellerflow.operators.constraints import TEXT_LIMITS
from tellerflow.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    cleansed_client_values,
    cleansed_product_values,
)
from tellerflow.operators.joins import join_counted
from tellerflow.sources.storage import ensure_checkpoint_dir

SCREENING_RULES = ("missing_keys", "repeated_accounts", "invalid_dates", "overlong_values")


def _overlong() -> Column:
    """True when any value of the row, cleansed as for the warehouse, is longer than its column allows."""
    values = cleansed_client_values() | cleansed_product_values() | {"channel": clean("channel")}
    limits = TEXT_LIMITS["dim_client"] | TEXT_LIMITS["dim_product"] | TEXT_LIMITS["fact_transaction"]
    return reduce(Column.__or__, [F.coalesce(F.length(values[c]) > limit, F.lit(False)) for c, limit in limits.items()])


def _account_in_delivery() -> Column:
    """Delivery and account of an enrollment; NULL for other events and for enrollments without an account."""
    named = (event_kind() == F.lit(ENROLLMENT)) & clean("account_number").isNotNull()
    return F.when(named, F.struct("batch_number", clean("account_number").alias("account_number")))


def conflicting_accounts(deliveries: DataFrame) -> DataFrame:
    """Accounts that one delivery enrolls with different values, and how many enrollments each has."""
    enrolled = deliveries.withColumn("_account", _account_in_delivery()).filter(F.col("_account").isNotNull())
    values = F.struct(*cleansed_product_values().values())
    return (
        enrolled.groupBy("_account")
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"), F.count(F.lit(1)).alias("_enrollments"))
        .filter(~F.col("_least").eqNullSafe(F.col("_greatest")))
        .select("_account", "_enrollments")
    )


def judge_deliveries(
    deliveries: DataFrame, calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END
) -> DataFrame:
    """The delivered rows unchanged, plus ``broken_rules``: the names of all rules that a row breaks."""
    ensure_checkpoint_dir(deliveries.sparkSession)
    first, last = F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date")
    kind = event_kind()
    event, signup = valid_date("event_date"), valid_date("signup_date")
    breaks = {
        "missing_keys": clean("client_number").isNull()
        | ((kind == F.lit(ENROLLMENT)) & clean("account_number").isNull()),
        "repeated_accounts": F.col("_enrollments").isNotNull(),
        "invalid_dates": (kind.isin(TRANSACTION, INTERACTION) & ~F.coalesce(event.between(first, last), F.lit(False))) | ~signup.between(first, last),
        "overlong_values": _overlong(),
    }
    named = F.array_compact(F.array(*[F.when(breaks[rule], F.lit(rule)) for rule in SCREENING_RULES]))
    conflicts = conflicting_accounts(deliveries).checkpoint()
    rows = join_counted(deliveries.withColumn("_account", _account_in_delivery()), conflicts, "_account", "_enrollments")
    return rows.select(*deliveries.columns, named.alias("broken_rules"))


def screening_report(judged: DataFrame) -> DataFrame:
    """Per delivery: rows received, rows breaking each rule, and rows breaking any."""
    return judged.groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("rows_received"),
        *[F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in SCREENING_RULES],
        F.count_if(F.size("broken_rules") > 0).alias("rows_quarantined"),
    )
