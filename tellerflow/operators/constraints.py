"""Warehouse integrity rules, checked as a job before every gold write.

Parquet tables enforce no keys, so each rule is a query that counts offending
rows: primary keys and business keys unique and non-NULL, references resolved,
fact dates and signup dates inside the calendar, NOT NULL fact keys, and text
lengths in characters. Row-level rules of one table share one aggregate; each
uniqueness rule is one grouping and each reference one anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import key_to_date
from tellerflow.operators.dimensions import CALENDAR_END, CALENDAR_START

# Maximum text lengths, in characters, of the warehouse columns.
TEXT_LIMITS = {
    "dim_client": {
        "client_number": 20,
        "first_name": 100,
        "last_name": 100,
        "email": 200,
        "mobile_number": 50,
        "gender": 10,
        "province": 100,
        "city": 100,
    },
    "dim_product": {"account_number": 20, "product_type": 50, "account_status": 20},
    "fact_transaction": {"channel": 50},
    "fact_interaction": {"channel": 50, "resolved_flag": 5},
}

PRIMARY_KEYS = {
    "dim_client": "client_key",
    "dim_product": "product_key",
    "fact_transaction": "transaction_key",
    "fact_interaction": "interaction_key",
}
BUSINESS_KEYS = {"dim_client": "client_number", "dim_product": "account_number"}
FACT_NOT_NULL = {
    "fact_transaction": ("client_key", "product_key", "date_key"),
    "fact_interaction": ("client_key", "date_key"),
}


class ConstraintViolationError(RuntimeError):
    """A table breaks at least one warehouse rule; nothing is written."""

    def __init__(self, table: str, violations: list[tuple[str, str, int]]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{t}.{c}={n}" for t, c, n in violations)
        super().__init__(f"refusing to write {table}: {detail}")


def _rows(table: str, pairs: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    wide = df.agg(*[agg.cast("long").alias(name) for name, agg in pairs])
    return wide.unpivot([], [n for n, _ in pairs], "constraint_name", "violations").select(
        F.lit(table).alias("table_name"), "constraint_name", "violations"
    )


def _repeated_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL value of ``column`` occurs more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
    )


def _in_calendar(key: Column, start: str, end: str) -> Column:
    d = key_to_date(key)
    return d.isNotNull() & (d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))


def _unresolved(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose reference has no parent, counted per key first so that busy keys meet the parents as one row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
    )


def _named(table: str, name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations")


def table_checks(
    table: str,
    df: DataFrame,
    dim_client: DataFrame | None = None,
    dim_product: DataFrame | None = None,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
) -> DataFrame:
    """All rule counts of one warehouse table: table_name, constraint_name, violations."""
    pk = PRIMARY_KEYS[table]
    row_rules: list[tuple[str, Column]] = [(f"pk_{pk}_not_null", F.count_if(F.col(pk).isNull()))]
    for column, limit in TEXT_LIMITS[table].items():
        row_rules.append((f"len_{column}_max_{limit}", F.count_if(F.length(column) > limit)))
    for column in FACT_NOT_NULL.get(table, ()):
        row_rules.append((f"nn_{column}", F.count_if(F.col(column).isNull())))
    if table == "dim_client":
        key = F.col("signup_date_key")
        row_rules.append(
            ("fk_signup_date_key_dim_date", F.count_if(key.isNotNull() & ~_in_calendar(key, calendar_start, calendar_end)))
        )
    if table in FACT_NOT_NULL:
        key = F.col("date_key")
        row_rules.append(
            ("fk_date_key_dim_date", F.count_if(key.isNotNull() & ~_in_calendar(key, calendar_start, calendar_end)))
        )
    parts = [_rows(table, row_rules, df), _named(table, f"pk_{pk}_unique", _repeated_rows(df, pk))]
    if table in BUSINESS_KEYS:
        bk = BUSINESS_KEYS[table]
        parts.append(
            _named(table, f"uq_{bk}_not_null", df.agg(F.count_if(F.col(bk).isNull()).cast("long").alias("violations")))
        )
        parts.append(_named(table, f"uq_{bk}_unique", _repeated_rows(df, bk)))
    if table in FACT_NOT_NULL and dim_client is not None:
        parts.append(_named(table, "fk_client_key_dim_client", _unresolved(df, "client_key", dim_client, "client_key")))
    if table == "fact_transaction" and dim_product is not None:
        parts.append(
            _named(table, "fk_product_key_dim_product", _unresolved(df, "product_key", dim_product, "product_key"))
        )
    return reduce(DataFrame.unionByName, parts)


def key_checks(
    table: str, df: DataFrame, dim_client: DataFrame | None = None, dim_product: DataFrame | None = None
) -> DataFrame:
    """The rule counts that hold for every write: keys present and unique, references resolved.

    Dates outside the calendar and overlong texts are left to the full load, which puts
    such rows into quarantine, and to the screening of deliveries.
    """
    keys = F.col("constraint_name").rlike("^(pk|uq)_|^fk_(client|product)_key")
    return table_checks(table, df, dim_client, dim_product).filter(keys)


def broken_rule(table: str, calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END) -> Column:
    """Name of the first rule that a row breaks by itself (text lengths, dates), or NULL."""
    rules = [(f"len_{c}_max_{limit}", F.length(c) > limit) for c, limit in TEXT_LIMITS[table].items()]
    day = "signup_date_key" if table == "dim_client" else "date_key"
    if table in FACT_NOT_NULL:
        rules.append((f"nn_{day}", F.col(day).isNull()))
    if table != "dim_product":
        rules.append((f"fk_{day}_dim_date", F.col(day).isNotNull() & ~_in_calendar(F.col(day), calendar_start, calendar_end)))
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])


def calendar_coverage(
    transactions: DataFrame,
    interactions: DataFrame,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
) -> DataFrame:
    """Facts that a full load would reject for their date, per table and month.

    Takes typed transactions and interactions. Missing and invalid dates form one
    row per table, with a NULL month and no dates.
    """
    known = F.col("client_number").isNotNull()
    dated = [
        transactions.filter(known).select(F.lit("fact_transaction").alias("table_name"), "date_key"),
        interactions.filter(known).distinct().select(F.lit("fact_interaction").alias("table_name"), "date_key"),
    ]
    rejected = dated[0].unionByName(dated[1]).filter(~_in_calendar(F.col("date_key"), calendar_start, calendar_end))
    return rejected.groupBy("table_name", F.trunc(key_to_date("date_key"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("date_key").alias("rejected_dates")
    )


def check_constraints(
    dim_client: DataFrame,
    dim_product: DataFrame,
    fact_transaction: DataFrame,
    fact_interaction: DataFrame,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
) -> DataFrame:
    """Every rule of the four warehouse tables, zero counts included."""
    bounds = {"calendar_start": calendar_start, "calendar_end": calendar_end}
    parts = [
        table_checks("dim_client", dim_client, **bounds),
        table_checks("dim_product", dim_product, **bounds),
        table_checks("fact_transaction", fact_transaction, dim_client, dim_product, **bounds),
        table_checks("fact_interaction", fact_interaction, dim_client, **bounds),
    ]
    return reduce(DataFrame.unionByName, parts)


def assert_valid(table: str, report: DataFrame) -> None:
    """Raise ``ConstraintViolationError`` when any rule of ``report`` counts a violation.

    The report has one row per rule, so collecting it is bounded by the rule
    count, not by the data.
    """
    bad = [(r.table_name, r.constraint_name, int(r.violations)) for r in report.filter("violations > 0").collect()]
    if bad:
        raise ConstraintViolationError(table, bad)
