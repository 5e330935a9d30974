"""Business questions over the dimensional warehouse.

Inputs are the gold tables: ``dim_client``, ``dim_product``,
``fact_transaction`` and ``fact_interaction``. Each function returns a lazy
DataFrame; nothing is collected. Facts are always aggregated per client or per
account before they meet a dimension, so the large side shrinks before any
join, and partial (map-side) aggregation absorbs hot clients and accounts.

"Now" is the as-of date: the latest transaction date in the facts, never the
clock. It enters each plan as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.columns import (
    MONEY,
    MONEY_SUM,
    cents,
    date_key,
    key_month,
    key_to_date,
    key_year,
    mean_money_half_up,
    month_name,
    percent_half_up,
    ratio_half_up,
)
from tellerflow.operators.joins import join_counted
from tellerflow.operators.ranking import tile_of, with_global_rank
from tellerflow.sources.storage import ensure_checkpoint_dir

UNKNOWN_ACCOUNT = "UNKNOWN"

AGE_BANDS = ("Under 25", "25-34", "35-44", "45-54", "55-64", "65+")
VALUE_TIERS = ("Tier 1 - Low Value", "Tier 2 - Medium Value", "Tier 3 - High Value", "Tier 4 - Very High Value")
LIFECYCLE_SEGMENTS = ("New", "Active", "At risk", "Dormant")
INTERACTION_GROUPS = ("0 interactions", "1-2 interactions", "3-5 interactions", "6+ interactions")


# ---------------------------------------------------------------- helpers


def as_of_date(fact_transaction: DataFrame) -> DataFrame:
    """One row: ``as_of``, the latest transaction date."""
    return fact_transaction.agg(key_to_date(F.max("date_key")).alias("as_of"))


def as_of_column(fact_transaction: DataFrame) -> Column:
    """The as-of date as a scalar subquery column."""
    return as_of_date(fact_transaction).scalar()


def real_accounts(dim_product: DataFrame) -> DataFrame:
    """Product members other than the Unknown member."""
    return dim_product.filter(F.col("account_number") != F.lit(UNKNOWN_ACCOUNT))


def client_values(dim_client: DataFrame, fact_transaction: DataFrame) -> DataFrame:
    """Every client with its value: the sum of absolute amounts (0 with none)."""
    per_client = fact_transaction.groupBy("client_key").agg(F.sum(F.abs("amount")).alias("value"))
    return dim_client.select("client_key").join(per_client, "client_key", "left").select(
        "client_key", F.coalesce(F.col("value"), F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias("value")
    )


def client_last_transaction(fact_transaction: DataFrame) -> DataFrame:
    return fact_transaction.groupBy("client_key").agg(F.max("date_key").alias("last_key"))


def _order_by_labels(df: DataFrame, column: str, labels: tuple[str, ...]) -> DataFrame:
    position = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(column))
    return df.orderBy(position)


def _holdings(fact_transaction: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Distinct (client_key, product_type) pairs from transactions on real accounts.

    Client and account pairs are made distinct before the join, so the join
    sees one row per pair instead of one per transaction.
    """
    pairs = fact_transaction.select("client_key", "product_key").distinct()
    return pairs.join(real_accounts(dim_product).select("product_key", "product_type"), "product_key").select(
        "client_key", "product_type"
    )


# ---------------------------------------------------------------- demographics


def province_share(dim_client: DataFrame) -> DataFrame:
    total = dim_client.agg(F.count(F.lit(1))).scalar()
    return (
        dim_client.groupBy("province")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .select("province", "customer_count", percent_half_up("customer_count", total).alias("percentage_of_total"))
        .orderBy(F.desc("customer_count"), "province")
    )


def age_at(birth: Column, as_of: Column) -> Column:
    """Completed years at ``as_of``; 29 February ages on 28 February in common years."""
    n = F.year(as_of) - F.year(birth)
    return F.when(F.add_months(birth, n * 12) > as_of, n - 1).otherwise(n)


def age_bands(dim_client: DataFrame, fact_transaction: DataFrame) -> DataFrame:
    a = as_of_column(fact_transaction)
    age = age_at(F.col("date_of_birth"), a)
    band = (
        F.when(F.col("date_of_birth").isNull(), F.lit("65+"))
        .when(age < 25, F.lit("Under 25"))
        .when(age < 35, F.lit("25-34"))
        .when(age < 45, F.lit("35-44"))
        .when(age < 55, F.lit("45-54"))
        .when(age < 65, F.lit("55-64"))
        .otherwise(F.lit("65+"))
    )
    out = dim_client.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("customer_count"))
    return _order_by_labels(out, "age_band", AGE_BANDS)


def monthly_signups(dim_client: DataFrame, years: int = 2) -> DataFrame:
    latest = dim_client.agg(key_to_date(F.max("signup_date_key"))).scalar()
    since = date_key(F.add_months(latest, -12 * years))
    k = F.col("signup_date_key")
    return (
        dim_client.filter(k.isNotNull() & (k >= since))
        .groupBy(key_year(k).alias("year_number"), key_month(k).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("signup_count"))
        .select("year_number", "month_number", month_name("month_number").alias("month_name"), "signup_count")
        .orderBy("year_number", "month_number")
    )


def problem_customers(dim_client: DataFrame) -> DataFrame:
    repeated = (
        dim_client.groupBy("client_number")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select("client_number", F.lit(True).alias("_repeated"))
    )
    attrs = ("email", "mobile_number", "first_name", "last_name", "date_of_birth", "gender", "province", "city")
    problem = F.lit(False)
    for c in attrs:
        problem = problem | F.col(c).isNull()
    problem = problem | (F.col("gender") == F.lit("U")) | F.coalesce(F.col("_repeated"), F.lit(False))
    return (
        dim_client.join(repeated, "client_number", "left")
        .agg(F.count_if(problem).alias("customers_with_data_quality_problems"))
    )


def duplicate_identities(dim_client: DataFrame) -> DataFrame:
    """One person under several client numbers: same upper-cased names and birth date."""
    known = dim_client.filter(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull()
    )
    return (
        known.groupBy(
            F.upper("first_name").alias("first_name"), F.upper("last_name").alias("last_name"), "date_of_birth"
        )
        .agg(F.count(F.lit(1)).alias("client_count"), F.min("client_number").alias("first_client_number"))
        .filter(F.col("client_count") >= 2)
        .orderBy(F.desc("client_count"), "first_client_number")
    )


# ---------------------------------------------------------------- products


def product_holders(fact_transaction: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        _holdings(fact_transaction, dim_product)
        .groupBy("product_type")
        .agg(F.count_distinct("client_key").alias("customer_count"))
        .orderBy(F.desc("customer_count"), "product_type")
    )


def multi_product_customers(fact_transaction: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_client = (
        _holdings(fact_transaction, dim_product)
        .groupBy("client_key")
        .agg(F.count_distinct("product_type").alias("_types"))
    )
    return per_client.agg(F.count_if(F.col("_types") >= 2).alias("customers_with_multiple_product_types"))


def balance_by_product(dim_product: DataFrame) -> DataFrame:
    return (
        real_accounts(dim_product)
        .groupBy("product_type")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("account_balance").cast(MONEY_SUM).alias("total_account_balance"),
            F.count("account_balance").alias("_balances"),
        )
        .select(
            "product_type",
            "account_count",
            "total_account_balance",
            mean_money_half_up("total_account_balance", "_balances").alias("average_account_balance"),
        )
        .orderBy("product_type")
    )


def _cross_sell_targets(
    fact_transaction: DataFrame, dim_product: DataFrame, has: str, lacks: str
) -> DataFrame:
    flags = (
        _holdings(fact_transaction, dim_product)
        .groupBy("client_key")
        .agg(
            F.max(F.col("product_type") == F.lit(has)).alias("_has"),
            F.max(F.col("product_type") == F.lit(lacks)).alias("_lacks"),
        )
    )
    return flags.filter(F.col("_has") & ~F.coalesce(F.col("_lacks"), F.lit(False))).select("client_key")


def cross_sell_count(
    fact_transaction: DataFrame, dim_product: DataFrame, has: str = "Savings", lacks: str = "Credit Card"
) -> DataFrame:
    return _cross_sell_targets(fact_transaction, dim_product, has, lacks).agg(
        F.count(F.lit(1)).alias("savings_without_credit_card")
    )


def cross_sell_list(
    dim_client: DataFrame,
    fact_transaction: DataFrame,
    dim_product: DataFrame,
    has: str = "Savings",
    lacks: str = "Credit Card",
) -> DataFrame:
    targets = _cross_sell_targets(fact_transaction, dim_product, has, lacks)
    return (
        dim_client.join(targets, "client_key", "left_semi")
        .select("client_number", "first_name", "last_name", "email", "mobile_number")
        .orderBy("client_number")
    )


def credit_utilisation(dim_product: DataFrame, threshold: str = "0.90") -> DataFrame:
    cards = dim_product.filter((F.col("product_type") == F.lit("Credit Card")) & (F.col("credit_limit") > 0))
    near = F.col("account_balance") >= F.lit(Decimal(threshold)) * F.col("credit_limit")
    return cards.agg(
        F.count(F.lit(1)).alias("total_credit_card_accounts"),
        F.count_if(near).alias("accounts_within_90_percent"),
    ).select(
        "total_credit_card_accounts",
        "accounts_within_90_percent",
        percent_half_up("accounts_within_90_percent", "total_credit_card_accounts").alias(
            "percentage_within_90_percent"
        ),
    )


# ---------------------------------------------------------------- transactions


def monthly_transaction_value(fact_transaction: DataFrame) -> DataFrame:
    k = F.col("date_key")
    return (
        fact_transaction.groupBy(key_year(k).alias("year_number"), key_month(k).alias("month_number"), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast(MONEY_SUM).alias("total_transaction_value"),
        )
        .select(
            "year_number",
            "month_number",
            month_name("month_number").alias("month_name"),
            "transaction_type",
            "transaction_count",
            "total_transaction_value",
        )
        .orderBy("year_number", "month_number", "transaction_type")
    )


def channel_usage(fact_transaction: DataFrame) -> DataFrame:
    return (
        fact_transaction.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast(MONEY_SUM).alias("total_transaction_value"),
            F.sum(F.abs("amount")).cast(MONEY_SUM).alias("total_absolute_transaction_value"),
        )
        .orderBy(F.desc("transaction_count"), "channel")
    )


def active_customers(dim_client: DataFrame, fact_transaction: DataFrame, days: int = 90) -> DataFrame:
    since = date_key(F.date_sub(as_of_column(fact_transaction), days))
    status = F.when(F.col("last_key") >= since, F.lit("Active")).otherwise(F.lit("Not Active"))
    return (
        dim_client.select("client_key")
        .join(client_last_transaction(fact_transaction), "client_key", "left")
        .groupBy(status.alias("activity_status"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("activity_status")
    )


def active_customers_any_event(
    dim_client: DataFrame, fact_transaction: DataFrame, fact_interaction: DataFrame, days: int = 90
) -> DataFrame:
    events = fact_transaction.select("client_key", "date_key").unionByName(
        fact_interaction.select("client_key", "date_key")
    )
    latest = events.agg(key_to_date(F.max("date_key"))).scalar()
    since = date_key(F.date_sub(latest, days))
    last = events.groupBy("client_key").agg(F.max("date_key").alias("last_key"))
    status = F.when(F.col("last_key") >= since, F.lit("Active")).otherwise(F.lit("Not Active"))
    return (
        dim_client.select("client_key")
        .join(last, "client_key", "left")
        .groupBy(status.alias("activity_status"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("activity_status")
    )


def top_customers(
    dim_client: DataFrame, fact_transaction: DataFrame, n: int = 20, months: int = 12
) -> DataFrame:
    a = as_of_column(fact_transaction)
    low = date_key(F.add_months(a, -months))
    high = date_key(a)
    k = F.col("date_key")
    per_client = (
        fact_transaction.filter((k > low) & (k <= high))
        .groupBy("client_key")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast(MONEY_SUM).alias("total_transaction_value"),
            F.sum(F.abs("amount")).cast(MONEY_SUM).alias("total_transaction_activity"),
        )
    )
    return (
        per_client.join(dim_client.select("client_key", "client_number", "first_name", "last_name"), "client_key")
        .select(
            "client_number",
            "first_name",
            "last_name",
            "transaction_count",
            "total_transaction_value",
            "total_transaction_activity",
        )
        .orderBy(F.desc_nulls_last("total_transaction_value"), F.asc("client_number"))
        .limit(n)
    )


def value_tier(rank: str, total: Column, tiers: int = 4) -> Column:
    """Label of the equal-count tier that holds position ``rank`` of ``total`` clients."""
    tile = tile_of(rank, total, tiers)
    if tiers != len(VALUE_TIERS):
        return F.concat(F.lit("Tier "), tile.cast("string"))
    return F.element_at(F.array(*[F.lit(x) for x in VALUE_TIERS]), tile)


def value_tiers(dim_client: DataFrame, fact_transaction: DataFrame, tiers: int = 4) -> DataFrame:
    """Equal-count tiers of all clients by value, ties broken by client_key (NTILE semantics)."""
    ranked = with_global_rank(client_values(dim_client, fact_transaction), ["value", "client_key"], "_rank")
    label = value_tier("_rank", ranked.agg(F.count(F.lit(1))).scalar(), tiers)
    out = ranked.groupBy(label.alias("value_tier")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("value").cast(MONEY_SUM).alias("total_transaction_value")
    )
    return out.orderBy("value_tier")


def lifecycle_segment(as_of: Column, recent: int = 90, at_risk: int = 180) -> Column:
    """Segment of a client from its ``signup_date_key`` and ``last_key``, the first rule that holds."""
    recent_key = date_key(F.date_sub(as_of, recent))
    risk_key = date_key(F.date_sub(as_of, at_risk))
    return (
        F.when(F.col("signup_date_key") >= recent_key, F.lit("New"))
        .when(F.col("last_key") >= recent_key, F.lit("Active"))
        .when(F.col("last_key") >= risk_key, F.lit("At risk"))
        .otherwise(F.lit("Dormant"))
    )


def lifecycle_segments(
    dim_client: DataFrame, fact_transaction: DataFrame, recent: int = 90, at_risk: int = 180
) -> DataFrame:
    segment = lifecycle_segment(as_of_column(fact_transaction), recent, at_risk)
    out = (
        dim_client.select("client_key", "signup_date_key")
        .join(client_last_transaction(fact_transaction), "client_key", "left")
        .groupBy(segment.alias("lifecycle_segment"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return _order_by_labels(out, "lifecycle_segment", LIFECYCLE_SEGMENTS)


def monthly_retention(fact_transaction: DataFrame) -> DataFrame:
    """Share of each month's transacting clients who transact again in the next calendar month."""
    k = F.col("date_key")
    active = (
        fact_transaction.filter(k.isNotNull())
        .select("client_key", (key_year(k) * 12 + key_month(k) - 1).alias("month_index"))
        .distinct()
    )
    following = active.select(
        "client_key", (F.col("month_index") - 1).alias("month_index"), F.lit(1).alias("_next")
    )
    per_month = (
        active.join(following, ["client_key", "month_index"], "left")
        .groupBy("month_index")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.count("_next").alias("retained_customers"))
    )
    return per_month.select(
        F.make_date(
            (F.floor(F.col("month_index") / 12)).cast("int"), (F.col("month_index") % 12 + 1).cast("int"), F.lit(1)
        ).alias("activity_month"),
        "active_customers",
        "retained_customers",
        percent_half_up("retained_customers", "active_customers").alias("retention_rate_percentage"),
    ).orderBy("activity_month")


def unusual_transactions(
    fact_transaction: DataFrame, dim_product: DataFrame, factor: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """Facts of at least ``factor`` times their account's mean absolute amount, with the account's count and sum.

    The account mean comes from an aggregate joined back on the account key, in a
    way that never puts all rows of a busy account into one task.
    """
    ensure_checkpoint_dir(fact_transaction.sparkSession)
    facts = fact_transaction.filter(F.col("amount").isNotNull()).select("product_key", "date_key", "amount", *keep)
    stats = (
        facts.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.abs("amount")).alias("_abs_sum"))
        .join(real_accounts(dim_product).select("product_key", "account_number"), "product_key", "left")
        .checkpoint()  # the join reads it several times
    )
    return join_counted(facts, stats, "product_key", "_n").filter(
        F.col("account_number").isNotNull() & (F.abs("amount") * F.col("_n") >= F.lit(factor) * F.col("_abs_sum"))
    )


def transaction_spikes(fact_transaction: DataFrame, dim_product: DataFrame, factor: int = 3) -> DataFrame:
    """Unusual transactions, each compared with its account's mean."""
    flagged = unusual_transactions(fact_transaction, dim_product, factor)
    return flagged.select(
        "account_number",
        key_to_date("date_key").alias("transaction_date"),
        F.col("amount").cast(MONEY).alias("transaction_value"),
        mean_money_half_up("_abs_sum", "_n").alias("average_account_transaction"),
        ratio_half_up(cents(F.abs("amount")) * F.col("_n"), cents("_abs_sum"), MONEY).alias("times_above_average"),
    ).orderBy(F.desc_nulls_first("times_above_average"), "account_number", "transaction_date")


# ---------------------------------------------------------------- interactions


def interactions_per_customer(fact_interaction: DataFrame) -> DataFrame:
    per_client = fact_interaction.groupBy("interaction_type", "client_key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_client.groupBy("interaction_type")
        .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_clients"))
        .select(
            "interaction_type",
            ratio_half_up("_rows", "_clients", "decimal(10,2)").alias("average_interactions_per_customer"),
        )
        .orderBy("interaction_type")
    )


def interaction_channels(fact_interaction: DataFrame) -> DataFrame:
    return (
        fact_interaction.groupBy("interaction_type", "channel")
        .agg(F.count(F.lit(1)).alias("interaction_count"))
        .orderBy("interaction_type", F.desc("interaction_count"), "channel")
    )


def resolution_rate(fact_interaction: DataFrame) -> DataFrame:
    return (
        fact_interaction.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("total_interactions"),
            F.count_if(F.col("resolved_flag") == F.lit("Y")).alias("resolved_interactions"),
        )
        .select(
            "channel",
            "total_interactions",
            "resolved_interactions",
            percent_half_up("resolved_interactions", "total_interactions").alias("resolution_rate_percentage"),
        )
        .orderBy("resolution_rate_percentage", "channel")
    )


def engagement_vs_value(
    dim_client: DataFrame, fact_transaction: DataFrame, fact_interaction: DataFrame
) -> DataFrame:
    contacts = fact_interaction.groupBy("client_key").agg(F.count(F.lit(1)).alias("_contacts"))
    per_client = client_values(dim_client, fact_transaction).join(contacts, "client_key", "left")
    n = F.coalesce(F.col("_contacts"), F.lit(0))
    group = (
        F.when(n == 0, F.lit("0 interactions"))
        .when(n <= 2, F.lit("1-2 interactions"))
        .when(n <= 5, F.lit("3-5 interactions"))
        .otherwise(F.lit("6+ interactions"))
    )
    out = (
        per_client.groupBy(group.alias("interaction_group"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("value").cast(MONEY_SUM).alias("total_transaction_value"))
        .select(
            "interaction_group",
            "customer_count",
            mean_money_half_up("total_transaction_value", "customer_count").alias("average_transaction_value"),
            "total_transaction_value",
        )
    )
    return _order_by_labels(out, "interaction_group", INTERACTION_GROUPS)


# ---------------------------------------------------------------- described measures


def leading_channels(fact_transaction: DataFrame, fact_interaction: DataFrame) -> DataFrame:
    """The leading channel by transaction count, by signed value, and per interaction type.

    Ties go to the channel first in code-point order, NULL first.
    """
    by_channel = fact_transaction.groupBy("channel").agg(
        F.count(F.lit(1)).cast(MONEY_SUM).alias("_count"), F.sum("amount").cast(MONEY_SUM).alias("_value")
    )
    candidates = (
        by_channel.select(
            F.lit("transaction_count").alias("measure"),
            F.lit(None).cast("string").alias("group_name"),
            "channel",
            F.col("_count").alias("value"),
        )
        .unionByName(
            by_channel.select(
                F.lit("transaction_value").alias("measure"),
                F.lit(None).cast("string").alias("group_name"),
                "channel",
                F.col("_value").alias("value"),
            )
        )
        .unionByName(
            fact_interaction.groupBy("interaction_type", "channel")
            .agg(F.count(F.lit(1)).cast(MONEY_SUM).alias("value"))
            .select(F.lit("interaction_count").alias("measure"), F.col("interaction_type").alias("group_name"), "channel", "value")
        )
    )
    best = Window.partitionBy("measure", "group_name").orderBy(
        F.desc_nulls_last("value"), F.asc_nulls_first("channel")
    )
    return (
        candidates.withColumn("_pick", F.row_number().over(best))
        .filter(F.col("_pick") == 1)
        .select("measure", "group_name", "channel", "value")
        .orderBy("measure", "group_name")
    )


def signup_trend(dim_client: DataFrame, months: int = 24) -> DataFrame:
    """Least-squares slope of monthly signups over the complete months before the latest signup's month."""
    k = F.col("signup_date_key")
    latest = dim_client.agg(F.max("signup_date_key")).scalar()
    latest_index = key_year(latest) * 12 + key_month(latest) - 1
    counts = (
        dim_client.filter(k.isNotNull())
        .select((key_year(k) * 12 + key_month(k) - 1).alias("month_index"))
        .filter((F.col("month_index") < latest_index) & (F.col("month_index") >= latest_index - months))
        .groupBy("month_index")
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    grid = dim_client.sparkSession.range(1, months + 1).select(
        F.col("id").alias("x"), (latest_index - months - 1 + F.col("id")).alias("month_index")
    )
    series = F.broadcast(grid).join(counts, "month_index", "left").select(
        F.col("x").cast("double").alias("x"), F.coalesce(F.col("signups"), F.lit(0)).cast("double").alias("y")
    )
    return series.agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("y", "x").alias("slope"),
        F.avg("y").alias("mean_signups"),
    )


def seasonal_index(fact_transaction: DataFrame) -> DataFrame:
    """Each calendar month's mean absolute monthly total over the type's mean monthly total."""
    k = F.col("date_key")
    monthly = (
        fact_transaction.filter(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type", key_year(k).alias("year_number"), key_month(k).alias("month_number"))
        .agg(F.coalesce(F.abs(F.sum("amount")).cast("double"), F.lit(0.0)).alias("month_value"))
    )
    overall = monthly.groupBy("transaction_type").agg(F.avg("month_value").alias("_overall"))
    by_month = monthly.groupBy("transaction_type", "month_number").agg(
        F.count(F.lit(1)).alias("years_seen"), F.avg("month_value").alias("_mean")
    )
    return (
        by_month.join(overall, "transaction_type")
        .select(
            "transaction_type",
            "month_number",
            "years_seen",
            F.when(F.col("_overall") != 0, F.col("_mean") / F.col("_overall")).alias("seasonal_index"),
        )
        .orderBy("transaction_type", "month_number")
    )


def resolution_significance(fact_interaction: DataFrame, critical: float = 1.96) -> DataFrame:
    """Pooled two-proportion z-test of each channel's resolution rate against all other channels."""
    per_channel = fact_interaction.groupBy("channel").agg(
        F.count(F.lit(1)).cast("double").alias("n1"),
        F.count_if(F.col("resolved_flag") == F.lit("Y")).cast("double").alias("x1"),
    )
    totals = fact_interaction.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_if(F.col("resolved_flag") == F.lit("Y")).cast("double").alias("x"),
    )
    n_all, x_all = totals.select("n").scalar(), totals.select("x").scalar()
    n1, x1 = F.col("n1"), F.col("x1")
    n2, x2 = n_all - n1, x_all - x1
    p = (x1 + x2) / (n1 + n2)
    denom = F.sqrt(p * (1 - p) * (F.lit(1.0) / n1 + F.lit(1.0) / F.when(n2 > 0, n2)))
    z = F.when((n2 > 0) & (denom > 0), (x1 / n1 - x2 / n2) / denom)
    return per_channel.select(
        "channel",
        z.alias("z_score"),
        F.when(z.isNotNull(), F.abs(z) >= F.lit(critical)).alias("significant"),
    ).orderBy("channel")


# ---------------------------------------------------------------- approximate measures


def approx_value_quantiles(
    dim_client: DataFrame, fact_transaction: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Deciles of client value from a mergeable quantile sketch (rank error about 1/accuracy)."""
    levels = [d / 10 for d in range(1, 10)]
    sketch = client_values(dim_client, fact_transaction).agg(
        F.percentile_approx("value", levels, accuracy).alias("_q")
    )
    return sketch.select(F.posexplode("_q").alias("_pos", "_v")).select(
        (F.col("_pos") + 1).cast("int").alias("decile"), F.col("_v").cast(MONEY_SUM).alias("value_at")
    )


def approx_heavy_accounts(fact_transaction: DataFrame, dim_product: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding more than ``share`` of all transaction rows.

    Counts are exact: a per-account count with map-side partial aggregation
    shuffles one row per account per task, which is as cheap as a sketch and
    carries no error. Only the (few) heavy accounts meet the product table.
    """
    per_account = fact_transaction.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = fact_transaction.agg(F.count(F.lit(1))).scalar()
    heavy = per_account.filter(F.col("approx_rows") > F.lit(share) * total)
    return (
        heavy.join(dim_product.select("product_key", "account_number"), "product_key")
        .select("account_number", "approx_rows")
        .orderBy(F.desc("approx_rows"), "account_number")
    )
