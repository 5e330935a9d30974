"""Incremental deliveries: batch and streamed loads agree, restarts add nothing, totals match batch queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tellerflow.plans import loads
from tellerflow.sources.extract import read_increments
from tellerflow.sources.months import MonthlyTable
from tellerflow.sources.storage import read_table

from .builders import extract, transactions
from .conftest import data_root

SMALL = "sf0.001"
TABLES = ("dim_client", "dim_product", "fact_transaction", "fact_interaction")


def _warehouse(spark, root):
    folder = os.path.join(data_root(), SMALL)
    return loads.Warehouse(spark, *[read_table(spark, folder, t) for t in TABLES], root)


def _deliveries(spark):
    return read_increments(spark, os.path.join(data_root(), SMALL, "extract_increments.parquet"))


def _state(wh):
    out = {}
    for t in TABLES:
        cols = [c for c in wh.current(t).columns]
        out[t] = sorted(map(tuple, wh.current(t).select(*cols).collect()), key=repr)
    return out


def _split_files(spark, target):
    """The deliveries as one Parquet file per delivery, written in delivery order."""
    inc = _deliveries(spark)
    numbers = [r.batch_number for r in inc.select("batch_number").distinct().orderBy("batch_number").collect()]
    for b in numbers:
        inc.filter(F.col("batch_number") == b).coalesce(1).write.parquet(f"{target}/delivery={b:04d}")
    return numbers


def test_stepwise_equals_one_pass_and_rerun_adds_nothing(spark, scratch):
    one = _warehouse(spark, f"{scratch}/one")
    report_one = sorted(map(tuple, loads.load_increment(one, _deliveries(spark)).collect()))
    steps = _warehouse(spark, f"{scratch}/steps")
    report_steps = sorted(map(tuple, loads.load_increment(steps, _deliveries(spark), deliveries_per_step=20).collect()))
    assert report_one == report_steps
    assert _state(one) == _state(steps)
    before = _state(one)
    loads.load_increment(one, _deliveries(spark))
    assert _state(one) == before


def test_one_pass_equals_one_delivery_at_a_time(spark, scratch):
    inc = _deliveries(spark).filter(F.col("batch_number") <= 4)
    together = _warehouse(spark, f"{scratch}/together")
    loads.load_increment(together, inc)
    single = _warehouse(spark, f"{scratch}/single")
    loads.load_increment(single, inc, deliveries_per_step=1)
    assert _state(together) == _state(single)
    added = together.current("fact_transaction").count() - read_table(
        spark, os.path.join(data_root(), SMALL), "fact_transaction"
    ).count()
    assert added > 0


def test_replaying_stored_rows_adds_no_facts(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/replay")
    inc = _deliveries(spark).filter(F.col("batch_number") <= 3)
    loads.load_increment(wh, inc)
    facts_before = wh.current("fact_transaction").count()
    replay = inc.withColumn("batch_number", F.col("batch_number") + 100)
    report = loads.load_increment(wh, replay).filter("batch_number > 100").collect()
    assert all(r.transactions_added == 0 and r.interactions_added == 0 and r.clients_added == 0 for r in report)
    assert wh.current("fact_transaction").count() == facts_before


def _made_up_deliveries(spark, folder):
    """Two deliveries of made-up transactions, in three files that each hold rows of both."""
    event = {"client_number": "C1", "event_type": "Transaction", "event_date": "2025-01-05", "transaction_type": "Fee", "channel": "ATM"}
    rows = extract(spark, [event | {"amount": str(k)} for k in range(12)])
    delivered = rows.withColumn("batch_number", (F.col("amount").cast("int") % 2 + 1)).withColumn("received_at", F.lit("2025-02-01").cast("timestamp"))
    for k in range(3):
        delivered.filter(F.floor(F.col("amount").cast("int") / 4) == k).coalesce(1).write.mode("append").parquet(folder)


def test_facts_stored_by_month_load_alike(spark, scratch):
    flat, monthly = _warehouse(spark, f"{scratch}/flat"), _warehouse(spark, f"{scratch}/monthly")
    for name in ("fact_transaction", "fact_interaction"):
        stored = MonthlyTable(spark, f"{scratch}/base", name, getattr(monthly, name).schema)
        stored.write(getattr(monthly, name))
        setattr(monthly, name, stored.read())
    reports = [
        sorted(map(tuple, loads.load_increment(wh, _deliveries(spark), deliveries_per_step=30).collect()))
        for wh in (flat, monthly)
    ]
    assert reports[0] == reports[1]
    for name in ("fact_transaction", "fact_interaction"):
        monthly_rows = monthly.current(name).drop("month")
        assert monthly_rows.exceptAll(flat.current(name)).count() == 0
        assert monthly_rows.count() == flat.current(name).count()
