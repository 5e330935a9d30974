"""Bringing stored facts in line with a corrected extract, month by month.

A month's content is summed up by its row count and two sums of row hashes, which needs
no shuffle of facts. Only months whose sums differ are compared row by row and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.columns import month_of
from tellerflow.operators import constraints
from tellerflow.operators.dimensions import CALENDAR_END, CALENDAR_START, assign_surrogate_keys
from tellerflow.operators.joins import unpaired
from tellerflow.sources.months import MonthlyTable
from tellerflow.sources.storage import ensure_checkpoint_dir
from tellerflow.sources.tables import row_hash

RELOAD_COLUMNS = ("table_name", "month", "stored_rows", "removed_rows", "added_rows", "rewritten")


def in_calendar(facts: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Facts dated within the calendar."""
    return facts.filter(F.col("date_key").between(int(start.replace("-", "")), int(end.replace("-", ""))))


def month_contents(facts: DataFrame, columns: list[str]) -> DataFrame:
    """A row per month that two tables share only if their facts of that month are the same."""
    hashes = [F.sum(row_hash(columns, seed).cast("decimal(38,0)")).alias(f"_hash_{seed}") for seed in (1, 2)]
    return facts.groupBy("month").agg(F.count(F.lit(1)).alias("_rows"), *hashes)


def reload_changed_months(table: str, stored: MonthlyTable, source: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Make the months of ``stored`` that ``source`` has facts in equal to it; report every month.

    ``source`` holds dated facts without keys. Equal facts are paired one to one, NULL equal
    to NULL: paired ones stay with their keys, other stored ones go, other source ones are
    added with keys above the stored maximum. The keys of the rewritten months are checked
    before they are written. Months without source facts stay. A second run changes nothing.
    """
    ensure_checkpoint_dir(source.sparkSession)
    key, columns = constraints.PRIMARY_KEYS[table], source.columns
    source = source.withColumn("month", month_of()).withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    facts = stored.read()
    before, wanted = month_contents(facts, columns).checkpoint(), month_contents(source, columns).checkpoint()
    differing = [r.month for r in wanted.join(before, wanted.columns, "left_anti").collect()]

    old, new = facts.filter(F.col("month").isin(differing)), source.filter(F.col("month").isin(differing))
    removed = unpaired(old, new, columns, key).checkpoint()
    missing = unpaired(new, old, columns, "_tie")
    order = [*[F.col(c).asc_nulls_first() for c in columns], "_tie"]
    added = assign_surrogate_keys(missing, key, order, facts).select(*facts.columns).checkpoint()
    if differing:
        rewritten = old.join(removed.select(key), key, "left_anti").select(*facts.columns).unionByName(added)
        constraints.assert_valid(table, constraints.key_checks(table, rewritten.drop("month"), **dimensions))
        stored.write(rewritten)

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("month").agg(F.count(F.lit(1)).alias(name))

    months = before.select("month", F.col("_rows").alias("stored_rows"))
    for part in (wanted.select("month"), counted(removed, "removed_rows"), counted(added, "added_rows")):
        months = months.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in RELOAD_COLUMNS[2:5]]
    report = months.groupBy("month").agg(*sums).withColumn("table_name", F.lit(table))
    return report.withColumn("rewritten", F.col("removed_rows") + F.col("added_rows") > 0).select(*RELOAD_COLUMNS)
