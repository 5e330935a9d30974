"""Proof that a full load lost nothing: every extract row and its money, by what became of it.

Source rows carry no identifier, and loading cleans, deduplicates and quarantines
them. What survives all of that is a row's cleansed value. So the extract, the stored
table and the quarantine are counted together per value, in one grouping, and the
counts say how many source rows were loaded, repeated, quarantined or lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.columns import ENROLLMENT, INTERACTION, MONEY_SUM, TRANSACTION, clean, event_kind, valid_money
from tellerflow.operators import facts, staging
from tellerflow.operators.dimensions import PRODUCT_VALUE_COLUMNS, cleansed_product_values, unknown_product_key
from tellerflow.plans.loads import known_clients
from tellerflow.sources.storage import read_layer


def _accounted(
    event_type: str, source: DataFrame, stored: DataFrame, quarantined: DataFrame, loaded: Column, distinct: bool
) -> DataFrame:
    """Outcomes of the source rows of one stored table, compared by all columns of ``source``.

    ``distinct`` tables hold one row of each group of equal source rows; the others of a
    group are repeats. ``loaded`` names the outcome of stored rows.
    """
    values = source.columns
    kinds = {"_source": source, "_stored": stored.select(*values), "_refused": quarantined.select(*values)}
    tagged = [
        rows.select(*values, *[F.lit(int(name == kind)).alias(name) for name in kinds]) for kind, rows in kinds.items()
    ]
    counts = reduce(DataFrame.unionByName, tagged).groupBy(*values).agg(*[F.sum(name).alias(name) for name in kinds])
    given, kept, refused = (F.col(name) for name in kinds)
    refused = F.when(refused > 0, given).otherwise(F.lit(0)) if distinct else F.least(refused, given)
    kept = F.least(kept, given - refused)
    repeated = F.when(kept > 0, given - refused - kept).otherwise(F.lit(0)) if distinct else F.lit(0)
    outcomes = {"quarantined": refused, "repeat": repeated, "lost": given - refused - kept - repeated}
    pairs = [F.struct(F.lit(name).alias("outcome"), rows.alias("rows")) for name, rows in outcomes.items()]
    pairs.append(F.struct(loaded.alias("outcome"), kept.alias("rows")))
    amount = F.coalesce("amount", F.lit(0)) if event_type == TRANSACTION else F.lit(0)
    return (
        counts.select(amount.alias("_amount"), F.inline(F.array(*pairs)))
        .filter(F.col("rows") > 0)
        .select(F.lit(event_type).alias("event_type"), "outcome", "rows", (F.col("_amount") * F.col("rows")).alias("money"))
    )


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row count and money of the landed extract by event type and outcome, for the full load stored at ``root``.

    Outcomes: ``unrouted`` (no known event type), ``no key``, ``quarantined``, ``repeat``,
    ``unknown account`` (stored on the Unknown member) and ``loaded``. A ``lost`` row would
    be one that no stored table accounts for; a sound load has none.
    """
    bronze = read_layer(spark, root, "bronze", "activity_extract")
    gold = {t: read_layer(spark, root, "gold", t) for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction")}
    refused = {t: read_layer(spark, root, "quarantine", t) for t in gold}
    clients = known_clients(gold["dim_client"], refused["dim_client"])

    kind = event_kind()
    key = F.when(kind == F.lit(ENROLLMENT), clean("account_number")).otherwise(clean("client_number"))
    without = bronze.filter(kind.isNull() | key.isNull()).select(
        F.coalesce(kind, F.lit("Other")).alias("event_type"),
        F.when(kind.isNull(), F.lit("unrouted")).otherwise(F.lit("no key")).alias("outcome"),
        F.lit(1).alias("rows"),
        F.when(kind == F.lit(TRANSACTION), valid_money("amount")).alias("money"),
    )

    enrolled = bronze.filter((kind == F.lit(ENROLLMENT)) & clean("account_number").isNotNull())
    enrolled = enrolled.select(*[value.alias(name) for name, value in cleansed_product_values().items()])
    transactions = facts.resolve_transactions(staging.stage_transactions(bronze), clients, gold["dim_product"])
    interactions = facts.typed_interactions(staging.stage_interactions(bronze)).join(clients, "client_number")
    on_unknown = F.col("product_key") == unknown_product_key(gold["dim_product"])
    loaded = F.lit("loaded")
    parts = [
        without,
        _accounted(
            ENROLLMENT, enrolled.select(*PRODUCT_VALUE_COLUMNS), gold["dim_product"], refused["dim_product"], loaded, True
        ),
        _accounted(
            INTERACTION,
            interactions.select(*facts.INTERACTION_VALUES),
            gold["fact_interaction"],
            refused["fact_interaction"],
            loaded,
            True,
        ),
        _accounted(
            TRANSACTION,
            transactions,
            gold["fact_transaction"],
            refused["fact_transaction"],
            F.when(on_unknown, F.lit("unknown account")).otherwise(loaded),
            False,
        ),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("event_type", "outcome")
        .agg(
            F.sum("rows").cast("long").alias("row_count"),
            F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
        )
    )
