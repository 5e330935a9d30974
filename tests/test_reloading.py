"""Stored facts follow a corrected extract month by month. All small rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from tellerflow.operators.constraints import ConstraintViolationError
from tellerflow.plans import jobs
from tellerflow.plans.reference import reference_sql
from tellerflow.plans.reloading import reload_changed_months
from tellerflow.sources.months import MonthlyTable

from .builders import clients, transactions
from .conftest import data_root

JAN, FEB, MAR = 20240110, 20240210, 20240310


def _stored(spark, scratch, rows):
    facts = transactions(spark, rows)
    table = MonthlyTable(spark, scratch, "fact_transaction", facts.schema)
    table.write(facts)
    return table


def _source(spark, rows):
    return transactions(spark, [(0, *r) for r in rows]).drop("transaction_key")


def _report(df):
    return {str(r.month): (r.stored_rows, r.removed_rows, r.added_rows, r.rewritten) for r in df.collect()}


def _versions(table):
    return {str(r.month): r.version for r in table.versions().collect()}


def test_only_months_that_differ_are_rewritten(spark, scratch):
    deposit = (1, 1, JAN, "Deposit", "ATM", 5)
    stored = _stored(spark, scratch, [
        (1, *deposit), (2, *deposit), (3, *deposit), (4, 1, 1, JAN, "Deposit", None, None),
        (5, 1, 1, FEB, None, "ATM", 7), (6, 1, 1, FEB, None, "ATM", 7),
        (7, 1, 1, MAR, "Deposit", "ATM", 9),
    ])
    first = _versions(stored)
    source = _source(spark, [
        deposit, (1, 1, JAN, "Deposit", None, None), (1, 1, JAN, None, "Deposit", None), (1, 1, JAN, None, "Deposit", None),
        (1, 1, FEB, None, "ATM", 7), (1, 1, FEB, None, "ATM", 7),
        (1, 1, 20240405, "Deposit", "ATM", 1),
    ])
    assert _report(reload_changed_months("fact_transaction", stored, source)) == {
        "2024-01-01": (4, 2, 2, True), "2024-02-01": (2, 0, 0, False),
        "2024-03-01": (1, 0, 0, False), "2024-04-01": (0, 0, 1, True),
    }
    after = {r.transaction_key: (r.date_key, r.transaction_type, r.channel) for r in stored.read().collect()}
    assert {k: v for k, v in after.items() if k <= 7} == {
        1: (JAN, "Deposit", "ATM"), 4: (JAN, "Deposit", None), 5: (FEB, None, "ATM"), 6: (FEB, None, "ATM"), 7: (MAR, "Deposit", "ATM"),
    }
    assert sorted(k for k in after if k > 7) == [8, 9, 10]
    second = _versions(stored)
    assert {m for m in second if second[m] != first.get(m)} == {"2024-01-01", "2024-04-01"}

    again = _report(reload_changed_months("fact_transaction", stored, source))
    assert all(r[1:] == (0, 0, False) for r in again.values()) and _versions(stored) == second


def test_a_value_that_moves_to_the_next_column_is_a_difference(spark, scratch):
    stored = _stored(spark, scratch, [(1, 1, 1, JAN, "Deposit", None, 5)])
    report = reload_changed_months("fact_transaction", stored, _source(spark, [(1, 1, JAN, None, "Deposit", 5)]))
    assert _report(report) == {"2024-01-01": (1, 1, 1, True)}


def test_a_broken_reference_leaves_all_months_as_they_were(spark, scratch):
    stored = _stored(spark, scratch, [(1, 1, 1, JAN, "Deposit", "ATM", 5)])
    before = _versions(stored)
    source = _source(spark, [(404, 1, JAN, "Deposit", "ATM", 5)])
    with pytest.raises(ConstraintViolationError):
        reload_changed_months("fact_transaction", stored, source, dim_client=clients(spark, [(1, "CL1")]))
    assert _versions(stored) == before


def test_empty_tables(spark, scratch):
    stored = _stored(spark, scratch, [])
    assert _report(reload_changed_months("fact_transaction", stored, _source(spark, []))) == {}
    assert stored.read().count() == 0
    filled = reload_changed_months("fact_transaction", stored, _source(spark, [(1, 1, JAN, "Deposit", "ATM", 5)]))
    assert _report(filled) == {"2024-01-01": (0, 0, 1, True)}
    assert [r.transaction_key for r in stored.read().collect()] == [1]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_job_counts_what_differs(spark, data_set):
    """Removed and added rows per month equal the multiset differences, computed apart."""
    folder = os.path.join(data_root(), data_set)
    con = duckdb.connect()
    for t in ("activity_extract", "dim_client", "dim_product", "fact_transaction", "fact_interaction"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = {}
    for table, rule, key in (
        ("fact_transaction", "resolve_transactions", "transaction_key"),
        ("fact_interaction", "resolve_interactions", "interaction_key"),
    ):
        source = con.sql(reference_sql(rule))
        day = source.columns.index("date_key")
        new = Counter(r for r in source.fetchall() if r[day] and 20220101 <= r[day] <= 20261231)
        old = Counter(con.sql(f"SELECT {', '.join(source.columns)} FROM {table}").fetchall())

        def per_month(rows, day=day):
            counts = Counter()
            for r, n in rows.items():
                counts[f"{r[day] // 10000}-{r[day] // 100 % 100:02}-01"] += n
            return counts

        had, has = per_month(old), per_month(new)
        removed, added = per_month(old - new), per_month(new - old)
        for m in had | has:
            gone = removed[m] if m in has else 0
            expected[table, m] = (had[m], gone, added[m], gone + added[m] > 0)
    got = {
        (r.table_name, str(r.month)): (r.stored_rows, r.removed_rows, r.added_rows, r.rewritten)
        for r in jobs.reload_changed_months_job(spark, folder).collect()
    }
    assert got == expected
