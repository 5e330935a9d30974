"""What is collected about unusual transactions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tellerflow.plans.evidence import fraud_evidence

from .builders import clients, interactions, products, transactions

LABELS = "transaction_key bigint, opened_at timestamp, outcome string, confirmed_fraud boolean"


def _evidence(spark, facts, contacts=(), outcomes=()):
    account = [(1, "AC1", "Savings", "Active", None, None, None), (9, "UNKNOWN", "Unknown", "Unknown", None, None, None)]
    labels = [(k, dt.datetime(2025, 1, 1), o, o == "Confirmed") for k, o in outcomes]
    found = fraud_evidence(
        transactions(spark, facts), products(spark, account), clients(spark, [(1, "CL1")]),
        interactions(spark, list(contacts)), spark.createDataFrame(labels, LABELS),
    )
    return {r.transaction_key: tuple(r)[1:] for r in found.collect()}


def test_only_earlier_days_count(spark):
    small = [(k, 1, 1, 20240101, "Fee", None, 1) for k in range(10, 20)]
    facts = [
        *small,
        (1, 1, 1, 20240102, "Fee", None, 90), (2, 1, 1, 20240102, "Fee", None, 90), (3, 2, 1, 20240103, "Fee", "ATM", -90),
        (4, 1, 1, 20240101, "Fee", "ATM", None), (5, 1, 1, None, "Fee", None, 90),
        (6, 1, 9, 20240101, "Fee", None, 1),
    ]
    contacts = [
        (1, 1, 20240101, "Phone", "Fraud Report", "Y"), (2, 1, 20240102, "Phone", "Fraud Report", "Y"),
        (3, 1, 20240109, "Phone", "Fraud Report", None), (4, 2, 20240104, "Phone", "Query", "Y"),
    ]
    got = _evidence(spark, facts, contacts, [(10, "Confirmed"), (1, "Confirmed"), (11, "Dismissed"), (3, "Open")])
    values = {k: (v[0], v[5], v[6], v[7], v[8]) for k, v in got.items()}
    assert values == {
        1: ("CL1", "Confirmed", 10, 1, 20240102),
        2: ("CL1", None, 10, 1, 20240102),
        3: (None, "Open", 1, 2, None),  # the one earlier use of the machine had no amount
        5: ("CL1", None, 0, 0, None),
    }


def test_no_facts(spark):
    assert _evidence(spark, []) == {}
