"""Small hand-built inputs for tests. All names, numbers and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tellerflow.sources.extract import EXTRACT_COLUMNS, EXTRACT_SCHEMA

DIM_CLIENT_DDL = (
    "client_key bigint, client_number string, first_name string, last_name string, email string, "
    "mobile_number string, date_of_birth date, gender string, province string, city string, signup_date_key int"
)
DIM_PRODUCT_DDL = (
    "product_key bigint, account_number string, product_type string, account_status string, "
    "credit_limit decimal(18,2), loan_amount decimal(18,2), account_balance decimal(18,2)"
)
FACT_TRANSACTION_DDL = (
    "transaction_key bigint, client_key bigint, product_key bigint, date_key int, transaction_type string, "
    "channel string, amount decimal(18,2)"
)
FACT_INTERACTION_DDL = (
    "interaction_key bigint, client_key bigint, date_key int, channel string, interaction_type string, "
    "resolved_flag string"
)


def extract(spark, rows: list[dict]):
    """An extract from partial rows; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in EXTRACT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def clients(spark, rows: list[tuple]):
    """rows: (client_key, client_number) or full tuples of the dimension."""
    full = [r if len(r) == 11 else (r[0], r[1], "F", "L", "e@x", "1", dt.date(1980, 1, 1), "F", "P", "C", 20220101)
            for r in rows]
    return spark.createDataFrame(full, DIM_CLIENT_DDL)


def products(spark, rows: list[tuple]):
    return spark.createDataFrame([tuple(r) for r in rows], DIM_PRODUCT_DDL)


def transactions(spark, rows: list[tuple]):
    """rows: (transaction_key, client_key, product_key, date_key, type, channel, amount)."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], money(r[6])) for r in rows], FACT_TRANSACTION_DDL
    )


def interactions(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, FACT_INTERACTION_DDL)
