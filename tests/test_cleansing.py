import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tellerflow.functions.columns import invalid_date, percent_half_up, ratio_half_up, valid_date, valid_money
from tellerflow.operators import dimensions, profiling, staging

from .builders import extract


def test_client_survivorship_takes_each_greatest_value(spark):
    raw = extract(
        spark,
        [
            {"client_number": "CL1", "first_name": "Ann", "last_name": "Zulu", "gender": "F", "event_type": "Transaction"},
            {"client_number": " CL1 ", "first_name": "Bea", "last_name": "Adams", "gender": "U", "event_type": "Transaction"},
            {"client_number": "  ", "first_name": "Zed", "event_type": "Transaction"},
            {"client_number": None, "first_name": "Zed", "event_type": "Transaction"},
        ],
    )
    rows = staging.stage_clients(raw).select("client_number", "first_name", "last_name", "gender").collect()
    assert [tuple(r) for r in rows] == [("CL1", "Bea", "Zulu", "U")]


def test_cleanse_clients_standardises(spark):
    raw = extract(
        spark,
        [
            {
                "client_number": " CL9 ",
                "first_name": "  ",
                "email": " A@X.COM ",
                "mobile_number": "+27 82-1 2",
                "gender": "x",
                "date_of_birth": "2024-02-30",
                "signup_date": " 2023-05-06 ",
                "event_type": "CRM Interaction",
            }
        ],
    )
    row = dimensions.cleanse_clients(staging.stage_clients(raw)).collect()[0]
    assert row.client_number == "CL9"
    assert row.first_name is None
    assert row.email == "a@x.com"
    assert row.mobile_number == "+2782-12"
    assert row.gender == "U"
    assert row.date_of_birth is None
    assert row.signup_date_key == 20230506


def test_dates_must_be_exact_and_real(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024",), ("",), (" 2024-02-29 ",), ("31/12/2024",), (None,)], "s string")
    rows = df.select(valid_date("s").alias("d"), invalid_date("s").alias("bad")).collect()
    assert [r.d for r in rows] == [None, None, None, dt.date(2024, 2, 29), None, None]
    assert [r.bad for r in rows] == [True, True, False, False, True, False]


def test_money_parsing_rounds_half_up_and_rejects_other_forms(spark):
    values = ["1.005", "1,000.5", "abc", "-0.005", "1e3", "R 300.00", " 12.345 ", "99999999999999999.99"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.m for r in df.select(valid_money("s").alias("m")).collect()]
    assert got == [Decimal("1.01"), None, None, Decimal("-0.01"), None, None, Decimal("12.35"), None]


def test_half_up_helpers_are_exact(spark):
    df = spark.createDataFrame([(1, 3, 2, 3), (2, 3, -7, 2), (0, 0, 5, 0), (1, 8, 1, 8)], "p long, w long, n long, d long")
    rows = df.select(percent_half_up("p", "w").alias("pct"), ratio_half_up("n", "d").alias("r")).collect()
    assert [r.pct for r in rows] == [Decimal("33.33"), Decimal("66.67"), None, Decimal("12.50")]
    assert [r.r for r in rows] == [Decimal("0.67"), Decimal("-3.50"), None, Decimal("0.13")]


def test_invalid_counts_and_event_routing(spark):
    raw = extract(
        spark,
        [
            {"event_type": " transaction", "amount": "abc", "date_of_birth": "n/a"},
            {"event_type": "TRANSACTION", "amount": "12.50", "date_of_birth": "1990-01-01"},
            {"event_type": "Product Enrollment", "account_balance": "1,250.00", "date_of_birth": ""},
            {"event_type": "Other", "amount": "R 300.00"},
        ],
    )
    row = profiling.profile_invalid_numbers(raw).collect()[0]
    assert (row.invalid_amount, row.invalid_account_balance) == (2, 1)
    assert profiling.profile_invalid_dates(raw).collect()[0].invalid_date_of_birth == 1
    assert staging.stage_transactions(raw).count() == 2
    assert staging.stage_products(raw).count() == 1


def test_value_shapes(spark):
    raw = extract(spark, [{"client_number": "CL0001"}, {"client_number": "cl 7"}, {"client_number": None}])
    got = {
        (r.shape, r.row_count)
        for r in profiling.profile_formats(raw, ("client_number",)).collect()
    }
    assert got == {("AA9999", 1), ("aa 9", 1), (None, 1)}
    assert F is not None


def test_a_final_line_break_makes_money_and_dates_invalid(spark):
    rows = spark.createDataFrame([("12\n",), ("12\r\n",), ("2024-01-05\n",), ("12",)], "v string")
    assert [r[0] for r in rows.select(valid_money("v")).collect()] == [None, None, None, 12]
    assert [r[0] for r in rows.select(valid_date("v")).collect()] == [None] * 4
