"""Client numbers of one person become one client. All small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tellerflow.operators import merging
from tellerflow.operators.identity import identity_clusters
from tellerflow.plans import jobs
from tellerflow.sources.storage import read_table

from .builders import clients, interactions, money, transactions
from .conftest import data_root

BORN = dt.date(1980, 1, 1)


def _merge(spark, dim_client, facts, contacts):
    clusters = identity_clusters(dim_client).select("client_number", "cluster_id")
    people = merging.merged_people(dim_client, clusters)
    moves = merging.client_moves(dim_client, clusters, people)
    transactions_after = merging.moved_facts(facts, moves).drop("survivor_key")
    moved = merging.moved_facts(contacts, moves)
    merged = merging.merged_interactions(moved)
    return {
        "clients": merging.merged_dimension(dim_client, moves, people),
        "transactions": transactions_after,
        "interactions": merging.all_interactions(moved, merged),
        "report": merging.merge_report(people, transactions_after, merged),
    }


@pytest.fixture
def dim_client(spark):
    return clients(spark, [
        (7, "CL1", None, "L", "a@x", None, None, None, None, None, None),
        (3, "CL2", "Ann", "M", "a@x", "111", None, None, "P2", None, 20220102),
        (5, "CL3", "Bea", "N", None, "111", BORN, None, "P3", None, 20220103),
        (9, "CL4", "Cyd", "O", "c@x", None, BORN, "F", "P4", "C4", 20220104),
    ])


def test_facts_move_and_gaps_are_filled(spark, dim_client):
    day = 20240105
    facts = transactions(spark, [
        (1, 7, 1, day, "Deposit", "ATM", 5), (2, 3, 1, day, "Deposit", "ATM", 5), (3, 5, 1, day, "Fee", None, None),
        (4, 9, 1, day, "Deposit", "ATM", 5), (5, None, 1, day, "Deposit", "ATM", 1),
    ])
    contacts = interactions(spark, [
        (1, 5, day, None, "Query", "Y"), (2, 3, day, None, "Query", "Y"), (3, 7, day, None, "Query", "N"),
        (4, 9, day, None, "Query", "Y"), (5, 9, day, None, "Query", "Y"),
    ])
    after = _merge(spark, dim_client, facts, contacts)
    first = (7, "CL1", "Ann", "L", "a@x", "111", BORN, None, "P2", None, 20220102)
    assert {tuple(r) for r in after["clients"].collect()} == {first, (9, "CL4", "Cyd", "O", "c@x", None, BORN, "F", "P4", "C4", 20220104)}
    moved = {r.transaction_key: (r.client_key, r.amount) for r in after["transactions"].collect()}
    assert moved == {1: (7, money(5)), 2: (7, money(5)), 3: (7, None), 4: (9, money(5)), 5: (None, money(1))}
    assert {(r.interaction_key, r.client_key) for r in after["interactions"].collect()} == {(1, 7), (3, 7), (4, 9), (5, 9)}
    [report] = after["report"].collect()
    assert tuple(report) == ("CL1", 3, *first[2:], 3, money(10), 2, 1)


def test_survivor_without_facts(spark, dim_client):
    after = _merge(spark, dim_client, transactions(spark, []), interactions(spark, []))
    [report] = after["report"].collect()
    assert tuple(report)[-4:] == (0, money(0), 0, 0)


def test_nobody_to_merge(spark):
    facts = transactions(spark, [(1, 1, 1, 20240105, "Deposit", "ATM", 5)])
    after = _merge(spark, clients(spark, [(1, "CL1")]), facts, interactions(spark, []))
    assert after["report"].count() == 0
    assert after["clients"].count() == 1 and after["transactions"].collect() == facts.collect()


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_job_keeps_all_money_and_clients_found(spark, monkeypatch, scratch, data_set):
    folder = os.path.join(data_root(), data_set)
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: scratch)
    report = jobs.merge_duplicate_clients_job(spark, folder).collect()
    clusters = jobs.identity_clusters_job(spark, folder).collect()
    assert {(r.client_number, r.merged_clients) for r in report} == {(r.cluster_id, r.cluster_size) for r in clusters}

    before, after = read_table(spark, folder, "fact_transaction"), spark.read.parquet(f"{scratch}/gold/fact_transaction")
    total = "count(1) AS n", "sum(amount) AS total"
    assert before.selectExpr(*total).collect() == after.selectExpr(*total).collect()
    removed = spark.read.parquet(f"{scratch}/repair/merged_clients")
    assert removed.count() == len(clusters) - len(report)
    contacts = spark.read.parquet(f"{scratch}/gold/fact_interaction")
    for facts in (after, contacts):
        assert facts.join(removed, "client_key").count() == 0
    gone = read_table(spark, folder, "fact_interaction").count() - contacts.count()
    assert gone == sum(r.interactions_removed for r in report)
