"""Client history, screening and reconciliation. All rows here are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tellerflow.operators import dimensions, history, screening, staging
from tellerflow.plans import loads, reconciliation
from tellerflow.sources.extract import read_increments
from tellerflow.sources.storage import read_layer, read_table

from .builders import clients, extract
from .conftest import data_root
from .helpers import as_multiset


def test_history_ends_as_a_dimension_overwritten_by_every_delivery(spark):
    folder = os.path.join(data_root(), "sf0.001")
    inc = read_increments(spark, f"{folder}/extract_increments.parquet").filter("batch_number <= 6").checkpoint()
    dim = read_table(spark, folder, "dim_client")
    versions = history.client_history(dim, inc).checkpoint()
    state = dim
    for batch in range(1, 7):
        cleansed = dimensions.cleanse_clients(staging.stage_clients(inc.filter(F.col("batch_number") == batch)))
        state = dimensions.upsert_client_dimension(cleansed, state).checkpoint()
        if batch in (3, 6):
            expected = as_multiset(state.select(*dimensions.CLIENT_VALUE_COLUMNS).collect())
            assert as_multiset(history.details_at(versions, batch).collect()) == expected
    per_client = versions.groupBy("client_number").agg(
        F.max("version").alias("last"), F.count("*").alias("n"), F.count_if(F.col("valid_until_batch").isNull()).alias("open")
    )
    assert per_client.filter("last != n OR open != 1").count() == 0


def test_incoming_null_starts_a_version_and_equal_details_do_not(spark):
    dim = clients(spark, [(1, "CL1", "Ann", None, None, None, None, "U", None, "Old Town", None)])
    rows = [{"client_number": " CL1", "first_name": "Ann", "city": city} for city in ("Old Town", None, None)]
    inc = extract(spark, rows[:1]).withColumn("batch_number", F.lit(1))
    for number, row in enumerate(rows[1:], 2):
        inc = inc.unionByName(extract(spark, [row]).withColumn("batch_number", F.lit(number)))
    got = sorted((r.version, r.city, r.valid_from_batch, r.valid_until_batch) for r in history.client_history(dim, inc).collect())
    assert got == [(1, "Old Town", 0, 2), (2, None, 2, None)]


def _delivery(spark, rows):
    return extract(spark, rows).withColumn("batch_number", F.lit(1)).withColumn("received_at", F.lit(None).cast("timestamp"))


def test_a_row_carries_every_rule_that_it_breaks(spark, scratch):
    enrolled = {"client_number": "CL1", "event_type": "product enrollment ", "account_number": "AC1", "account_balance": "1"}
    event = {"client_number": "CL1", "event_type": "Transaction", "event_date": "2024-02-29"}
    rows = [
        event,
        event | {"client_number": " ", "event_date": "2024-02-30", "first_name": "x" * 101},
        event | {"event_date": "2021-12-31"},
        event | {"signup_date": "2027-01-01"},
        event | {"gender": "undisclosed", "resolved_flag": "perhaps"},  # coded on loading, so never too long
        enrolled, enrolled | {"account_balance": "1.00"},
        enrolled | {"account_number": "AC2"}, enrolled | {"account_number": "AC2 ", "account_balance": None},
        enrolled | {"account_number": None},
        {"client_number": "CL1", "event_type": None, "event_date": "n/a"},
    ]
    deliveries = _delivery(spark, rows)
    broken = [sorted(r.broken_rules) for r in screening.judge_deliveries(deliveries).collect()]
    assert sorted(b for b in broken if b) == [
        ["invalid_dates"], ["invalid_dates"], ["invalid_dates", "missing_keys", "overlong_values"],
        ["missing_keys"], ["repeated_accounts"], ["repeated_accounts"],
    ]
    report = loads.screen_deliveries(deliveries, scratch).collect()
    assert [tuple(r) for r in report] == [(1, 11, 2, 2, 3, 1, 6)]
    passed, refused = (loads.screened_rows(spark, scratch, p) for p in (True, False))
    both = passed.unionByName(refused.drop("broken_rules"))
    assert as_multiset(both.collect()) == as_multiset(deliveries.collect())
    assert (passed.count(), refused.count()) == (5, 6)


def test_no_deliveries(spark, scratch):
    assert loads.screen_deliveries(_delivery(spark, []), scratch).count() == 0


def test_reconciliation_accounts_for_every_row(spark, scratch):
    source = os.path.join(data_root(), "odd", "activity_extract.parquet")
    loads.build_warehouse(spark, source, scratch)
    rows = reconciliation.load_reconciliation(spark, scratch).collect()
    assert {r.outcome for r in rows} <= {"unrouted", "no key", "quarantined", "repeat", "unknown account", "loaded"}
    assert sum(r.row_count for r in rows) == spark.read.parquet(source).count()
    stored = {t: read_layer(spark, scratch, "gold", t) for t in ("fact_transaction", "fact_interaction")}
    kept = [r for r in rows if r.outcome in ("unknown account", "loaded")]
    of = {k: sum(r.row_count for r in kept if r.event_type == k) for k in ("Transaction", "CRM Interaction")}
    assert of == {"Transaction": stored["fact_transaction"].count(), "CRM Interaction": stored["fact_interaction"].count()}
    money = sum((r.total_amount for r in kept), Decimal(0))
    assert money == stored["fact_transaction"].agg(F.sum("amount")).first()[0]


def test_reconciliation_names_lost_rows(spark, scratch):
    """A stored fact that vanishes after the load shows as lost."""
    row = {"client_number": "CL1", "event_type": "Transaction", "event_date": "2024-01-05", "amount": "5"}
    extract(spark, [row, row | {"amount": "6"}]).write.parquet(f"{scratch}/source.parquet")
    loads.build_warehouse(spark, f"{scratch}/source.parquet", f"{scratch}/whole")
    for layer, table in [("bronze", "activity_extract")] + [
        (layer, t) for layer in ("gold", "quarantine") for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction")
    ]:
        rows = read_layer(spark, f"{scratch}/whole", layer, table)
        rows = rows.filter("amount < 6") if (layer, table) == ("gold", "fact_transaction") else rows
        rows.write.parquet(f"{scratch}/part/{layer}/{table}")
    got = {r.outcome: (r.row_count, r.total_amount) for r in reconciliation.load_reconciliation(spark, f"{scratch}/part").collect()}
    assert got == {"unknown account": (1, Decimal("5.00")), "lost": (1, Decimal("6.00"))}
