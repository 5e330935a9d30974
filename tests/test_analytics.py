import datetime as dt
from decimal import Decimal

from tellerflow.plans import analytics

from .builders import clients, interactions, key, money, products, transactions

A = dt.date(2025, 2, 28)


def _client(k, dob=None, signup=20200101):
    return (k, f"CL{k}", "F", "L", None, None, dob, "F", "P", "C", signup)


def test_age_counts_birthdays_on_28_february_and_null_as_oldest(spark):
    dc = clients(spark, [_client(1, dt.date(2000, 2, 29)), _client(2, None), _client(3, dt.date(2000, 3, 1))])
    ft = transactions(spark, [(1, 1, 1, key(A), "Deposit", "ATM", 1)])
    got = {r.age_band: r.customer_count for r in analytics.age_bands(dc, ft).collect()}
    assert got == {"25-34": 1, "65+": 1, "Under 25": 1}


def test_credit_utilisation_example(spark):
    dp = products(
        spark,
        [
            (1, "A1", "Credit Card", "Active", money(1000), None, money(900)),
            (2, "A2", "Credit Card", "Closed", money(1000), None, money(899.99)),
            (3, "A3", "Credit Card", "Active", money(1000), None, None),
            (4, "A4", "Credit Card", "Active", money(0), None, money(5)),
        ],
    )
    row = analytics.credit_utilisation(dp).collect()[0]
    assert tuple(row) == (3, 1, Decimal("33.33"))


def test_lifecycle_boundaries(spark):
    days = [90, 91, 180, 181]
    dc = clients(spark, [_client(k + 1) for k in range(len(days))] + [_client(9)])
    rows = [(k + 1, k + 1, 1, key(A - dt.timedelta(days=d)), "Fee", "ATM", -1) for k, d in enumerate(days)]
    rows.append((9, 9, 1, key(A), "Fee", "ATM", -1))
    got = {r.lifecycle_segment: r.customer_count for r in analytics.lifecycle_segments(dc, transactions(spark, rows)).collect()}
    assert got == {"Active": 2, "At risk": 2, "Dormant": 1}


def test_top_customers_window_excludes_exactly_one_year_back(spark):
    dc = clients(spark, [_client(1), _client(2)])
    ft = transactions(
        spark,
        [(1, 1, 1, key(A), "Deposit", "ATM", 5), (2, 2, 1, key(dt.date(2024, 2, 28)), "Deposit", "ATM", 500)],
    )
    got = [r.client_number for r in analytics.top_customers(dc, ft).collect()]
    assert got == ["CL1"]


def test_six_equal_clients_make_tiers_of_2_2_1_1(spark):
    dc = clients(spark, [_client(k) for k in range(1, 7)])
    ft = transactions(spark, [(k, k, 1, key(A), "Fee", "ATM", -10) for k in range(1, 7)])
    got = {r.value_tier: r.customer_count for r in analytics.value_tiers(dc, ft).collect()}
    assert got == {
        "Tier 1 - Low Value": 2,
        "Tier 2 - Medium Value": 2,
        "Tier 3 - High Value": 1,
        "Tier 4 - Very High Value": 1,
    }


def test_retention_over_a_gap(spark):
    dates = [dt.date(2024, 12, 5), dt.date(2025, 1, 9), dt.date(2025, 3, 2)]
    ft = transactions(spark, [(i, 1, 1, key(d), "Fee", "ATM", -1) for i, d in enumerate(dates)])
    got = [(r.activity_month, r.retention_rate_percentage) for r in analytics.monthly_retention(ft).collect()]
    assert got == [
        (dt.date(2024, 12, 1), Decimal("100.00")),
        (dt.date(2025, 1, 1), Decimal("0.00")),
        (dt.date(2025, 3, 1), Decimal("0.00")),
    ]


def test_spikes_against_the_account_mean(spark):
    dp = products(spark, [(1, "A1", "Savings", "Active", None, None, None), (2, "A2", "Savings", "Active", None, None, None)])
    ft = transactions(
        spark,
        [(1, 1, 1, 20250101, "Deposit", "ATM", 1), (2, 1, 1, 20250102, "Deposit", "ATM", 1),
         (3, 1, 1, 20250103, "Deposit", "ATM", 1), (4, 1, 1, 20250104, "Fee", "ATM", -9),
         (5, 1, 2, 20250105, "Fee", "ATM", 0)],
    )
    got = sorted(
        (r.account_number, r.transaction_value, r.average_account_transaction, r.times_above_average)
        for r in analytics.transaction_spikes(ft, dp).collect()
    )
    assert got == [("A1", Decimal("-9.00"), Decimal("3.00"), Decimal("3.00")), ("A2", Decimal("0.00"), Decimal("0.00"), None)]


def test_laws_counts_sum_to_clients(spark):
    dc = clients(spark, [_client(k) for k in range(1, 12)])
    ft = transactions(spark, [(k, k % 7 + 1, 1, key(A) - k, "Fee", "ATM", -k) for k in range(1, 30)])
    fi = interactions(spark, [(k, k % 5 + 1, key(A), "Call", "Query", "Y") for k in range(1, 9)])
    for df in (
        analytics.province_share(dc),
        analytics.active_customers(dc, ft),
        analytics.lifecycle_segments(dc, ft),
        analytics.value_tiers(dc, ft),
        analytics.engagement_vs_value(dc, ft, fi),
    ):
        assert sum(r.customer_count for r in df.collect()) == 11
    tiers = sum(r.total_transaction_value for r in analytics.value_tiers(dc, ft).collect())
    bands = sum(r.total_transaction_value for r in analytics.engagement_vs_value(dc, ft, fi).collect())
    assert tiers == bands
