from pyspark.sql import functions as F

from tellerflow.operators.constraints import table_checks
from tellerflow.operators.joins import join_counted, possible_matches
from tellerflow.operators.profiling import profile_duplicate_rows
from tellerflow.plans import analytics

from .builders import clients, extract, products, transactions


def test_counted_join_keeps_every_row(spark):
    keys = [1] * 3000 + list(range(2, 3002)) + [None]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    per_key = rows.filter("k IS NOT NULL AND k != 7").groupBy("k").agg(F.count("*").alias("n"))
    got = {r.i: r.n for r in join_counted(rows, per_key, "k", "n").collect()}
    assert len(got) == len(keys)
    assert all(got[i] == (3000 if k == 1 else None if k in (None, 7) else 1) for i, k in enumerate(keys))


def test_spikes_of_a_busy_account(spark):
    dp = products(spark, [(1, "A1", "Savings", "Active", None, None, None), (-1, "UNKNOWN", None, None, None, None, None)])
    rows = [(i, 1, 1, 20250101, "Fee", "ATM", -1) for i in range(2000)] + [(9000, 1, 1, 20250102, "Fee", "ATM", -50)]
    rows += [(9001 + i, 1, -1, 20250103, "Fee", "ATM", a) for i, a in enumerate([1] * 9 + [100])]
    got = [(r.account_number, int(r.transaction_value)) for r in analytics.transaction_spikes(transactions(spark, rows), dp).collect()]
    assert got == [("A1", -50)]


def test_unresolved_references_count_rows(spark):
    ft = transactions(spark, [(i, 5 if i < 3 else 1, 1, 20250101, "Fee", "ATM", 1) for i in range(6)])
    checks = table_checks("fact_transaction", ft, clients(spark, [(1, "C1")]))
    assert {r.constraint_name: r.violations for r in checks.collect()}["fk_client_key_dim_client"] == 3


def test_possible_matches_pass_and_few_others(spark):
    rows = spark.range(5000)
    for bits, most in ((1 << 26, 100), (1 << 10, 1000)):
        got = {r.id for r in possible_matches(rows, F.xxhash64("id"), rows.where("id % 50 = 0").select(F.xxhash64("id")), bits).collect()}
        assert set(range(0, 5000, 50)) <= got and len(got) <= most


def test_repeated_rows_are_found_without_a_shuffle_of_all_others(spark):
    rows = [{"client_number": f"C{i}", "city": "X"} for i in range(50)] + [{"client_number": "C7", "city": "X"}, {}, {}, {"city": "C8"}]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = profile_duplicate_rows(extract(spark, rows))
        assert {(r.client_number, r.city, r.duplicate_count) for r in repeated.collect()} == {("C7", "X", 2), (None, None, 2)}
        assert "SortMergeJoin" not in repeated._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
