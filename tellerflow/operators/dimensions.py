"""Gold dimensions: cleansing, surrogate keys, insert-only loads and Type 1 upserts.

Surrogate keys are dense integers continuing after the largest stored key, in
business-key order. They come from an exact distributed rank, so they do not
depend on partitioning and never funnel the dimension through one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.columns import (
    ENROLLMENT,
    MONEY,
    clean,
    date_key,
    event_kind,
    valid_date,
    valid_money,
)
from tellerflow.operators.ranking import with_global_rank

UNKNOWN_ACCOUNT = "UNKNOWN"

DIM_CLIENT_COLUMNS = (
    "client_key",
    "client_number",
    "first_name",
    "last_name",
    "email",
    "mobile_number",
    "date_of_birth",
    "gender",
    "province",
    "city",
    "signup_date_key",
)
DIM_PRODUCT_COLUMNS = (
    "product_key",
    "account_number",
    "product_type",
    "account_status",
    "credit_limit",
    "loan_amount",
    "account_balance",
)
CLIENT_VALUE_COLUMNS = DIM_CLIENT_COLUMNS[1:]
PRODUCT_VALUE_COLUMNS = DIM_PRODUCT_COLUMNS[1:]

DIM_DATE_COLUMNS = (
    "date_key",
    "full_date",
    "day_number",
    "month_number",
    "month_name",
    "quarter_number",
    "year_number",
    "day_of_week",
    "day_name",
)
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2026-12-31"


# ---------------------------------------------------------------- calendar


def build_date_dimension(
    spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END, existing: DataFrame | None = None
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, skipping days already in ``existing``.

    The day count comes from the two bounds, so the calendar's size is fixed by
    its parameters, not by the data. Weekdays number Sunday as 1.
    """
    first = _dt.date.fromisoformat(start)
    days = (_dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    cal = spark.range(0, max(days, 0)).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day_number"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter_number"),
        F.year("full_date").alias("year_number"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
    )
    if existing is not None:
        cal = cal.join(existing.select("date_key"), "date_key", "left_anti")
    return cal.select(*DIM_DATE_COLUMNS)


# ---------------------------------------------------------------- cleansing


def cleansed_client_values() -> dict[str, Column]:
    """How each client column of the warehouse is derived from raw text."""
    gender = F.upper(clean("gender"))
    return {
        "client_number": clean("client_number"),
        "first_name": clean("first_name"),
        "last_name": clean("last_name"),
        "email": F.lower(clean("email")),
        "mobile_number": F.replace(clean("mobile_number"), F.lit(" "), F.lit("")),
        "date_of_birth": valid_date("date_of_birth"),
        "gender": F.when(gender.isin("M", "F", "U"), gender).otherwise(F.lit("U")),
        "province": clean("province"),
        "city": clean("city"),
        "signup_date_key": date_key(valid_date("signup_date")),
    }


def cleansed_product_values() -> dict[str, Column]:
    """How each account column of the warehouse is derived from raw text."""
    texts = {c: clean(c) for c in ("account_number", "product_type", "account_status")}
    return texts | {c: valid_money(c) for c in ("credit_limit", "loan_amount", "account_balance")}


def cleanse_clients(stg_client: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, standardised clients from staged ones; ``keep`` passes extra columns through.

    Trims and blanks-to-NULL every text; email lower-cased; mobile without
    spaces; birth date parsed strictly; gender coded M, F or U (anything else
    U); signup date as a yyyyMMdd key. Exact duplicates collapse and rows
    without a client number are dropped.
    """
    out = stg_client.select(*keep, *[value.alias(name) for name, value in cleansed_client_values().items()])
    return out.filter(F.col("client_number").isNotNull()).distinct()


def cleanse_products(stg_product: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed product rows from staged enrollments; the owner is dropped, exact duplicates collapse."""
    out = stg_product.select(*keep, *[value.alias(name) for name, value in cleansed_product_values().items()])
    return out.filter(F.col("account_number").isNotNull()).distinct()


# ---------------------------------------------------------------- keys


def max_key(existing: DataFrame | None, key: str) -> Column:
    """The largest stored key as a scalar column, 0 when there is none."""
    if existing is None:
        return F.lit(0).cast("long")
    return F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0)).cast("long")


def assign_surrogate_keys(
    new_rows: DataFrame, key: str, order: Sequence[Column | str], existing: DataFrame | None = None
) -> DataFrame:
    """Give ``new_rows`` keys m+1, m+2, ... in ``order``, m being the largest key in ``existing``."""
    ranked = with_global_rank(new_rows, order, "_key_rank")
    base = max_key(existing, key)
    return ranked.select((base + F.col("_key_rank")).alias(key), *new_rows.columns)


def new_client_keys(cleansed: DataFrame, dim_client: DataFrame | None) -> DataFrame:
    """(client_number, client_key) for cleansed clients not yet in the dimension, by client number."""
    numbers = cleansed.select("client_number").distinct()
    if dim_client is not None:
        numbers = numbers.join(dim_client.select("client_number"), "client_number", "left_anti")
    return assign_surrogate_keys(numbers, "client_key", ["client_number"], dim_client).select(
        "client_number", "client_key"
    )


# ---------------------------------------------------------------- insert-only loads


def load_client_dimension(cleansed: DataFrame, dim_client: DataFrame | None) -> DataFrame:
    """The dimension plus one row per new client number; known members are never changed."""
    keys = new_client_keys(cleansed, dim_client)
    added = keys.join(cleansed, "client_number").select(*DIM_CLIENT_COLUMNS)
    if dim_client is None:
        return added
    return dim_client.select(*DIM_CLIENT_COLUMNS).unionByName(added)


def new_products(cleansed: DataFrame, dim_product: DataFrame | None) -> DataFrame:
    """Cleansed rows whose account is not yet in the dimension, keyed after the largest product key.

    An account arriving with two different cleansed rows yields two rows,
    which the constraint checks then report.
    """
    rows = cleansed.select(*PRODUCT_VALUE_COLUMNS)
    if dim_product is not None:
        rows = rows.join(dim_product.select("account_number"), "account_number", "left_anti")
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_VALUE_COLUMNS]
    return assign_surrogate_keys(rows, "product_key", order, dim_product).select(*DIM_PRODUCT_COLUMNS)


def load_product_dimension(cleansed: DataFrame, dim_product: DataFrame | None) -> DataFrame:
    added = new_products(cleansed, dim_product)
    if dim_product is None:
        return added
    return dim_product.select(*DIM_PRODUCT_COLUMNS).unionByName(added)


def unknown_member(dim_product: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The Unknown product member, keyed one above the largest key, when the dimension lacks it."""
    base = max_key(dim_product, "product_key")
    row = spark.range(1).select(
        (base + 1).alias("product_key"),
        F.lit(UNKNOWN_ACCOUNT).alias("account_number"),
        F.lit("Unknown").alias("product_type"),
        F.lit("Unknown").alias("account_status"),
        F.lit(None).cast(MONEY).alias("credit_limit"),
        F.lit(None).cast(MONEY).alias("loan_amount"),
        F.lit(None).cast(MONEY).alias("account_balance"),
    )
    if dim_product is None:
        return row
    present = dim_product.filter(F.col("account_number") == F.lit(UNKNOWN_ACCOUNT))
    return row.join(present.select("account_number"), "account_number", "left_anti").select(*DIM_PRODUCT_COLUMNS)


def ensure_unknown_member(dim_product: DataFrame) -> DataFrame:
    """All rows of the dimension plus the Unknown member if it is missing (idempotent)."""
    return dim_product.select(*DIM_PRODUCT_COLUMNS).unionByName(unknown_member(dim_product, dim_product.sparkSession))


def unknown_product_key(dim_product: DataFrame) -> Column:
    return dim_product.filter(F.col("account_number") == F.lit(UNKNOWN_ACCOUNT)).agg(F.max("product_key")).scalar()


# ---------------------------------------------------------------- Type 1 upserts


def upsert_client_dimension(cleansed: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Type 1 client dimension: incoming attributes overwrite (NULL included), keys stay, new clients get new keys."""
    incoming = cleansed.select(*CLIENT_VALUE_COLUMNS)
    known = dim_client.select("client_key", "client_number")
    refreshed = known.join(incoming, "client_number").select(*DIM_CLIENT_COLUMNS)
    untouched = dim_client.join(incoming.select("client_number"), "client_number", "left_anti").select(
        *DIM_CLIENT_COLUMNS
    )
    keys = new_client_keys(incoming, dim_client)
    added = keys.join(incoming, "client_number").select(*DIM_CLIENT_COLUMNS)
    return untouched.unionByName(refreshed).unionByName(added)


def latest_enrollments(raw: DataFrame) -> DataFrame:
    """One cleansed product row per account: its latest enrollment by valid event date.

    Ties on the date go to the greatest row; the choice is made by a
    partially aggregated ``max_by``, so accounts with many enrollments are
    reduced map-side.
    """
    rows = cleanse_products(
        raw.filter(event_kind("event_type") == F.lit(ENROLLMENT)).withColumn(
            "_enrolled", valid_date("event_date")
        ),
        keep=["_enrolled"],
    )
    values = F.struct(*[F.col(c) for c in PRODUCT_VALUE_COLUMNS[1:]])
    rank = F.struct(F.col("_enrolled"), *[F.col(c) for c in PRODUCT_VALUE_COLUMNS[1:]])
    latest = rows.groupBy("account_number").agg(F.max_by(values, rank).alias("_v"))
    return latest.select("account_number", *[F.col(f"_v.{c}").alias(c) for c in PRODUCT_VALUE_COLUMNS[1:]])


def upsert_product_dimension(incoming: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Type 1 product dimension: status, limits and balances refreshed, keys kept, new accounts added.

    ``incoming`` holds one row per account (see ``latest_enrollments``). The
    Unknown member is never refreshed.
    """
    incoming = incoming.select(*PRODUCT_VALUE_COLUMNS).filter(F.col("account_number") != F.lit(UNKNOWN_ACCOUNT))
    known = dim_product.select("product_key", "account_number")
    refreshed = known.join(incoming, "account_number").select(*DIM_PRODUCT_COLUMNS)
    untouched = dim_product.join(incoming.select("account_number"), "account_number", "left_anti").select(
        *DIM_PRODUCT_COLUMNS
    )
    added = new_products(incoming, dim_product)
    return untouched.unionByName(refreshed).unionByName(added)
