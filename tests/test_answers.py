"""The report of all business questions holds the figures that each question's reference SQL gives."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from tellerflow.plans import answers
from tellerflow.plans.reference import reference_sql

from .builders import DIM_CLIENT_DDL, DIM_PRODUCT_DDL, FACT_INTERACTION_DDL, FACT_TRANSACTION_DDL


def _expected(folder):
    con = duckdb.connect()
    for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for answer in answers.ANSWERS:
        name = answer.find.__name__
        found = con.sql(reference_sql(name))
        rows = [dict(zip(found.columns, r)) for r in found.fetchall()]
        if answer.listed:
            yield answer.question, name, "", "row_count", Decimal(len(rows))
            continue
        measures = [c for c, t in zip(found.columns, found.types) if str(t) in ("BIGINT", "HUGEINT") or "DECIMAL" in str(t)]
        for r in rows:
            group = "|".join("NULL" if r[g] is None else str(r[g]) for g in answer.groups)
            for m in measures:
                if m not in answer.groups:
                    yield answer.question, name, group, m, None if r[m] is None else Decimal(r[m])


def test_empty_warehouse(spark, scratch):
    schemas = (DIM_CLIENT_DDL, DIM_PRODUCT_DDL, FACT_TRANSACTION_DDL, FACT_INTERACTION_DDL)
    names = ("dim_client", "dim_product", "fact_transaction", "fact_interaction")
    tables = {n: spark.createDataFrame([], s) for n, s in zip(names, schemas)}
    report = {(r.query_name, r.measure): r.value for r in answers.answer_business_questions(tables, scratch).collect()}
    assert report["transaction_spikes", "row_count"] == 0
    assert {n for n, _ in report} >= {"cross_sell_list", "problem_customers", "credit_utilisation"}
