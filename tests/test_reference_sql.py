"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tellerflow.plans import jobs
from tellerflow.plans.reference import reference_names, reference_sql

from .conftest import data_root
from .helpers import as_multiset, duck_rows, spark_rows

TABLES = (
    "activity_extract",
    "extract_increments",
    "dim_client",
    "dim_product",
    "fact_transaction",
    "fact_interaction",
    "fraud_labels",
)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, data_set):
    folder = os.path.join(data_root(), data_set)
    job = getattr(jobs, f"{name}_job")
    got = job(spark, folder)
    columns, expected = duck_rows(_duck(folder), reference_sql(name))
    assert got.columns == columns
    assert as_multiset(spark_rows(got)) == as_multiset(expected)
