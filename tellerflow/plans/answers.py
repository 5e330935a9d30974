"""The twenty business questions answered in one run, each as a table, and all figures in one report."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tellerflow.functions.columns import MONEY_SUM
from tellerflow.plans import analytics
from tellerflow.sources.storage import read_layer, write_layer


class Answer(NamedTuple):
    """An answer to a question: how it is found, from which tables, and what its rows are about."""

    question: int
    find: Callable[..., DataFrame]
    tables: tuple[str, ...]
    groups: tuple[str, ...] = ()
    listed: bool = False  # a list too long for the report, which gives its row count


CLIENTS, PRODUCTS, TRANSACTIONS, INTERACTIONS = "dim_client", "dim_product", "fact_transaction", "fact_interaction"

ANSWERS = (
    Answer(1, analytics.province_share, (CLIENTS,), ("province",)),
    Answer(2, analytics.age_bands, (CLIENTS, TRANSACTIONS), ("age_band",)),
    Answer(3, analytics.monthly_signups, (CLIENTS,), ("year_number", "month_number")),
    Answer(4, analytics.problem_customers, (CLIENTS,)),
    Answer(5, analytics.product_holders, (TRANSACTIONS, PRODUCTS), ("product_type",)),
    Answer(5, analytics.multi_product_customers, (TRANSACTIONS, PRODUCTS)),
    Answer(6, analytics.balance_by_product, (PRODUCTS,), ("product_type",)),
    Answer(7, analytics.cross_sell_count, (TRANSACTIONS, PRODUCTS)),
    Answer(7, analytics.cross_sell_list, (CLIENTS, TRANSACTIONS, PRODUCTS), listed=True),
    Answer(8, analytics.credit_utilisation, (PRODUCTS,)),
    Answer(9, analytics.monthly_transaction_value, (TRANSACTIONS,), ("year_number", "month_number", "transaction_type")),
    Answer(10, analytics.channel_usage, (TRANSACTIONS,), ("channel",)),
    Answer(11, analytics.active_customers, (CLIENTS, TRANSACTIONS), ("activity_status",)),
    Answer(12, analytics.top_customers, (CLIENTS, TRANSACTIONS), ("client_number",)),
    Answer(13, analytics.interactions_per_customer, (INTERACTIONS,), ("interaction_type",)),
    Answer(14, analytics.interaction_channels, (INTERACTIONS,), ("interaction_type", "channel")),
    Answer(15, analytics.resolution_rate, (INTERACTIONS,), ("channel",)),
    Answer(16, analytics.value_tiers, (CLIENTS, TRANSACTIONS), ("value_tier",)),
    Answer(17, analytics.lifecycle_segments, (CLIENTS, TRANSACTIONS), ("lifecycle_segment",)),
    Answer(18, analytics.engagement_vs_value, (CLIENTS, TRANSACTIONS, INTERACTIONS), ("interaction_group",)),
    Answer(19, analytics.monthly_retention, (TRANSACTIONS,), ("activity_month",)),
    Answer(20, analytics.transaction_spikes, (TRANSACTIONS, PRODUCTS), listed=True),
)


def figures(answer: Answer, found: DataFrame) -> DataFrame:
    """The report rows of one answer: a row for each of its rows and counts or amounts."""
    group = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in answer.groups])
    if answer.listed:
        found = found.agg(F.count(F.lit(1)).alias("row_count"))
    measures = [f.name for f in found.schema.fields if isinstance(f.dataType, (LongType, DecimalType))]
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY_SUM).alias("value")) for m in measures]
    return found.select(
        F.lit(answer.question).alias("question"),
        F.lit(answer.find.__name__).alias("query_name"),
        group.alias("group_name"),
        F.inline(F.array(*pairs)),
    )


def answer_business_questions(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every answer as a table of its name under ``root``, and the report of all figures; return the report."""
    spark = tables[CLIENTS].sparkSession
    for answer in ANSWERS:
        write_layer(answer.find(*[tables[t] for t in answer.tables]), root, "answers", answer.find.__name__)
    parts = [figures(answer, read_layer(spark, root, "answers", answer.find.__name__)) for answer in ANSWERS]
    write_layer(reduce(DataFrame.unionByName, parts), root, "reports", "business_questions")
    return read_layer(spark, root, "reports", "business_questions")
