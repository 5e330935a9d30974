import os

import pytest
from pyspark.sql import functions as F

from tellerflow.plans import loads
from tellerflow.sources.extract import EXTRACT_COLUMNS, SchemaMismatchError, read_extract_csv

from .conftest import data_root


def test_csv_round_trip_lands_every_line(spark, scratch):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "activity_extract.parquet"))
    csv_path = f"{scratch}/extract_csv"
    (
        source.coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(csv_path)
    )
    bronze = loads.land_extract(spark, f"{csv_path}/*.csv", f"{scratch}/wh")
    assert bronze.columns == list(EXTRACT_COLUMNS)
    # CSV cannot tell an empty field from a missing one, so blanks land as NULL.
    expected = source.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in EXTRACT_COLUMNS])
    assert bronze.exceptAll(expected).count() == 0
    assert expected.exceptAll(bronze).count() == 0
    again = loads.land_extract(spark, f"{csv_path}/*.csv", f"{scratch}/wh")
    assert again.count() == source.count()


def test_wrong_columns_fail_before_writing(spark, scratch):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "activity_extract.parquet"))
    bad = f"{scratch}/bad.parquet"
    source.drop("amount").write.parquet(bad)
    with pytest.raises(SchemaMismatchError):
        loads.land_extract(spark, bad, f"{scratch}/wh")
    assert not os.path.exists(f"{scratch}/wh/bronze".replace("file:", ""))
    csv_path = f"{scratch}/bad_csv"
    source.withColumnRenamed("email", "mail").coalesce(1).write.option("header", True).csv(csv_path)
    with pytest.raises(Exception):
        read_extract_csv(spark, f"{csv_path}/*.csv").collect()
