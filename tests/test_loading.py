import datetime as dt

import pytest
from pyspark.sql import functions as F

from tellerflow.operators import constraints, dimensions, staging
from tellerflow.plans import loads
from tellerflow.sources.storage import read_layer

from .builders import clients, extract, money, products, transactions


def _dims(spark):
    dc = clients(spark, [(1, "CL1"), (2, "CL2")])
    dp = products(
        spark,
        [
            (1, "AC1", "Savings", "Active", None, None, money(10)),
            (2, "UNKNOWN", "Unknown", "Unknown", None, None, None),
        ],
    )
    return dc, dp


def _tx(client, account, amount, date="2024-01-05"):
    return {
        "client_number": client,
        "account_number": account,
        "event_type": "Transaction",
        "event_date": date,
        "transaction_type": "Deposit",
        "channel": "ATM",
        "amount": amount,
    }


def test_insert_only_keeps_old_city_and_upsert_takes_new(spark):
    dc = clients(spark, [(5, "CL1", "Ann", "Zulu", None, None, None, "F", "P", "Old Town", None)])
    raw = extract(spark, [{"client_number": "CL1", "city": "New Town", "event_type": "Transaction"},
                          {"client_number": "CL2", "city": "Far", "event_type": "Transaction"}])
    cleansed = dimensions.cleanse_clients(staging.stage_clients(raw))
    keys = dimensions.new_client_keys(cleansed, dc)
    assert [tuple(r) for r in keys.collect()] == [("CL2", 6)]
    loaded = dimensions.load_client_dimension(cleansed, dc)
    assert {r.client_number: r.city for r in loaded.collect()} == {"CL1": "Old Town", "CL2": "Far"}
    upserted = dimensions.upsert_client_dimension(cleansed, dc)
    got = {r.client_number: (r.client_key, r.city, r.first_name) for r in upserted.collect()}
    assert got == {"CL1": (5, "New Town", None), "CL2": (6, "Far", None)}
    again = dimensions.upsert_client_dimension(cleansed, upserted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upserted.collect()))


def test_unknown_member_is_added_once(spark):
    dp = products(spark, [(3, "AC1", "Savings", "Active", None, None, None)])
    once = dimensions.ensure_unknown_member(dp)
    twice = dimensions.ensure_unknown_member(once)
    rows = twice.filter(F.col("account_number") == "UNKNOWN").collect()
    assert len(rows) == 1 and rows[0].product_key == 4


def test_repeated_enrollment_fails_the_checked_write(spark, scratch):
    raw = extract(
        spark,
        [
            {"account_number": "AC1", "product_type": "Savings", "account_status": "Active", "event_type": "Product Enrollment"},
            {"account_number": "AC1", "product_type": "Savings", "account_status": "Closed", "event_type": "Product Enrollment"},
        ],
    )
    products_ = dimensions.load_product_dimension(dimensions.cleanse_products(staging.stage_products(raw)), None)
    with pytest.raises(constraints.ConstraintViolationError):
        loads.write_checked("dim_product", products_, loads.LoadTables(spark, scratch))


def test_out_of_calendar_fact_date_is_a_violation(spark):
    dc, dp = _dims(spark)
    ft = transactions(spark, [(1, 1, 1, 20211231, "Deposit", "ATM", 5), (2, 1, 9, 20240101, "Deposit", "ATM", 5)])
    report = {r.constraint_name: r.violations for r in constraints.table_checks("fact_transaction", ft, dc, dp).collect()}
    assert report["fk_date_key_dim_date"] == 1
    assert report["fk_product_key_dim_product"] == 1
    assert report["pk_transaction_key_unique"] == 0


def test_full_load_of_a_clean_extract(spark, scratch, tmp_path):
    rows = [
        {"client_number": "CL1", "first_name": "Ann", "signup_date": "2022-03-01", "event_type": "Product Enrollment",
         "event_date": "2022-03-01", "account_number": "AC1", "product_type": "Savings", "account_status": "Active",
         "account_balance": "10.00"},
        _tx("CL1", "AC1", "5"),
        _tx("CL1", "AC9", "6"),
        {"client_number": "CL1", "event_type": "CRM Interaction", "event_date": "2024-02-01", "channel": "Chat",
         "interaction_type": "Query", "resolved_flag": "n"},
    ]
    source = f"{scratch}/source"
    extract(spark, rows).write.parquet(source)
    counts = {r.table_name: r.row_count for r in loads.build_warehouse(spark, source, f"{scratch}/wh").collect()}
    assert counts == {"dim_date": 1826, "dim_client": 1, "dim_product": 2, "fact_transaction": 2, "fact_interaction": 1}
    orphan = read_layer(spark, f"{scratch}/wh", "gold", "fact_transaction").filter("amount = 6").collect()[0]
    assert orphan.product_key == 2
    layers = loads.verify_layers(spark, f"{scratch}/wh")
    assert layers.count() == 9
    assert dt.date(2022, 1, 1) == read_layer(spark, f"{scratch}/wh", "gold", "dim_date").agg(F.min("full_date")).first()[0]
