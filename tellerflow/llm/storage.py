"""Intermediate tables, written to the session's shared folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerflow.sources.storage import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame once to a fresh shared folder and return it as a plain scan.

    This cuts the lineage: a lost executor costs the tasks it ran, never the work before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
