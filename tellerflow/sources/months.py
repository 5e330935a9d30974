"""Fact tables stored by month, so that one month can be replaced without touching the others.

Every write goes to a fresh version folder with a folder for each month, and is published
by a record of its months once it is complete. A month's newest published version counts.
Writers that stop midway leave nothing that readers see, and no file is changed or removed.
The number of months is bounded by the calendar, so their list may pass through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tellerflow.functions.columns import month_of
from tellerflow.sources.storage import layer_path
from tellerflow.sources.tables import stored_table

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder name that Spark gives to NULL


class MonthlyTable:
    """One fact table under ``root``; ``schema`` names its columns, without ``month``."""

    RECORD = "month date, version string, run int"

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType):
        self.spark = spark
        self.schema = StructType(list(schema.fields)).add("month", DateType())
        self.path = layer_path(root, "gold", table)
        self.record_path = layer_path(root, "gold", f"{table}_months")

    def records(self) -> DataFrame:
        found = stored_table(self.spark, self.record_path)
        return self.spark.createDataFrame([], self.RECORD) if found is None else found

    def versions(self) -> DataFrame:
        """month and version: where the valid rows of each month are."""
        return self.records().groupBy("month").agg(F.max_by("version", "run").alias("version"))

    def write(self, facts: DataFrame) -> None:
        """Replace every month that occurs in ``facts`` by its rows there.

        Rows are spread by date and key, so a task writes few months and a busy month has many tasks.
        """
        run = (self.records().agg(F.max("run")).first()[0] or 0) + 1
        version = f"v{run}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/version={version}"
        rows = facts.withColumn("month", month_of()).select(*self.schema.names)
        rows.repartitionByRange("date_key", self.schema.names[0]).write.partitionBy("month").parquet(folder)
        written = stored_table(self.spark, folder)
        if written is not None:
            months = written.select(F.col("month").cast("date")).distinct()
            records = months.select("month", F.lit(version).alias("version"), F.lit(run).alias("run"))
            records.coalesce(1).write.mode("append").parquet(self.record_path)

    def read(self) -> DataFrame:
        """All valid rows, with their ``month``; filters on it leave other months unread."""
        folders = [f"{self.path}/version={r.version}/month={r.month or NO_MONTH}" for r in self.versions().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return stored.select(*self.schema.names)
