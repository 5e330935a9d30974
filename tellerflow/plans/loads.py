"""Loading the warehouse: bronze landing, silver split, gold build and incremental deliveries.

Layout under a warehouse root folder::

    bronze/activity_extract
    silver/stg_client, stg_product, stg_transaction, stg_interaction
    gold/dim_date, dim_client, dim_product, fact_transaction, fact_interaction

Bronze and silver are overwritten by each load; gold only grows. Every gold
write is preceded by the constraint checks on exactly the rows about to be
written (they are checkpointed first, so the checked rows and the written rows
are the same even if a lost executor forces recomputation).

Incremental loads keep the stored warehouse as a read-only base and write
their additions beside it, partitioned by delivery number, plus a record of
completed deliveries. A stopped run is resumed by running it again: only the
additions of recorded loads count, so nothing is loaded twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.columns import ENROLLMENT, INTERACTION, TRANSACTION, event_kind, month_of
from tellerflow.operators import constraints, dimensions, facts, screening, staging
from tellerflow.operators.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_CLIENT_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    PRODUCT_VALUE_COLUMNS,
)
from tellerflow.sources.extract import read_extract
from tellerflow.sources.storage import ensure_checkpoint_dir, layer_path, read_layer, write_layer
from tellerflow.sources.tables import LoadTables, ResumableTables, stored_table

GOLD_TABLES = ("dim_date", "dim_client", "dim_product", "fact_transaction", "fact_interaction")


def _count_rows(tables: dict[str, DataFrame], name: str = "row_count") -> DataFrame:
    """Row counts of stored tables: table_name and ``name``."""
    counts = [df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(t).alias("table_name"), name) for t, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- bronze and silver


def land_extract(spark: SparkSession, source_path: str, root: str) -> DataFrame:
    """Land the raw extract as the bronze table, overwriting any earlier landing.

    If there is one, the file is read in full before it is touched, so a malformed
    line leaves it as it was.
    """
    ensure_checkpoint_dir(spark)
    raw = read_extract(spark, source_path)
    if stored_table(spark, layer_path(root, "bronze", "activity_extract")) is not None:
        raw = raw.checkpoint(eager=True)
    write_layer(raw, root, "bronze", "activity_extract", "overwrite")
    return read_layer(spark, root, "bronze", "activity_extract")


def stage_silver(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write the four silver tables (overwriting) and return their row counts."""
    for name, df in staging.stage_all(raw).items():
        write_layer(df, root, "silver", name, "overwrite")
    return _count_rows({t: read_layer(spark, root, "silver", t) for t in staging.SILVER_TABLES})


def write_checked(
    table: str, df: DataFrame, tables: LoadTables, calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END), **dims: DataFrame
) -> DataFrame:
    """Check ``df`` against the rules of ``table``, store it only when no rule is broken, and read it back."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    checks = constraints.table_checks(table, rows, **dims, calendar_start=calendar[0], calendar_end=calendar[1])
    constraints.assert_valid(table, checks)
    return tables.keep("gold", table, lambda: rows)


def known_clients(dim_client: DataFrame, quarantined: DataFrame) -> DataFrame:
    """client_number and client_key of stored and quarantined clients.

    Quarantined clients get negative keys, by which their facts are told apart.
    """
    negative = (-F.pmod(F.xxhash64("client_number"), F.lit(2**62)) - 1).alias("client_key")
    return dim_client.select("client_number", "client_key").unionByName(quarantined.select("client_number", negative))


def load_silver(spark: SparkSession, source_path: str, tables: LoadTables) -> dict[str, DataFrame]:
    """The first half of the full load: bronze, and the four silver tables by name."""
    raw = tables.keep("bronze", "activity_extract", lambda: read_extract(spark, source_path))
    return {name: tables.keep("silver", name, lambda df=df: df) for name, df in staging.stage_all(raw).items()}


def build_warehouse(
    spark: SparkSession,
    source_path: str,
    root: str,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    tables: LoadTables | None = None,
) -> DataFrame:
    """Full load from the raw extract into an empty warehouse at ``root``, or into ``tables``.

    Dimensions are written before facts. Rows that break a rule by themselves go
    to a quarantine table with the rule's name: overlong text, missing or
    out-of-calendar dates, every version of an account enrolled with different
    values. Transactions of a quarantined account point to the Unknown member;
    facts of a quarantined client are quarantined too. What remains is checked
    before each gold write, and a violation stops the load. Returns stored and
    quarantined row counts of the five gold tables.
    """
    ensure_checkpoint_dir(spark)
    calendar = (calendar_start, calendar_end)
    tables = tables or LoadTables(spark, root)
    silver = load_silver(spark, source_path, tables)

    def load(
        table: str,
        incoming: Callable[[], DataFrame],
        keyed: Callable[[DataFrame], DataFrame],
        also: Column | None = None,
        **dims: DataFrame,
    ) -> DataFrame:
        """Store the incoming rows that break a rule in quarantine, and the others, keyed and checked, in gold."""
        if tables.finished("gold", table):
            return tables.read("gold", table)
        rule = constraints.broken_rule(table, *calendar)
        judged = incoming().withColumn("broken_rule", rule if also is None else F.coalesce(also, rule)).checkpoint(eager=True)
        tables.keep("quarantine", table, lambda: judged.filter("broken_rule IS NOT NULL"))
        return write_checked(table, keyed(judged.filter("broken_rule IS NULL").drop("broken_rule")), tables, calendar, **dims)

    def enrolled_versions() -> DataFrame:
        enrolled = dimensions.cleanse_products(silver["stg_product"])
        return enrolled.join(enrolled.groupBy("account_number").agg(F.count(F.lit(1)).alias("_versions")), "account_number")

    def with_unknown(sound: DataFrame) -> DataFrame:
        products = dimensions.load_product_dimension(sound.drop("_versions"), None)
        return products.unionByName(dimensions.unknown_member(products, spark))

    tables.keep("gold", "dim_date", lambda: dimensions.build_date_dimension(spark, *calendar))
    dim_client = load(
        "dim_client",
        lambda: dimensions.cleanse_clients(silver["stg_client"]),
        lambda sound: dimensions.load_client_dimension(sound, None),
    )
    repeated = F.when(F.col("_versions") > 1, F.lit("uq_account_number_unique"))
    dim_product = load("dim_product", enrolled_versions, with_unknown, repeated)

    known = known_clients(dim_client, tables.read("quarantine", "dim_client"))
    of_refused = F.when(F.col("client_key") < 0, F.lit("client_quarantined"))
    load(
        "fact_transaction",
        lambda: facts.resolve_transactions(silver["stg_transaction"], known, dim_product),
        lambda sound: facts.load_transactions(sound, None),
        of_refused,
        dim_client=dim_client,
        dim_product=dim_product,
    )
    load(
        "fact_interaction",
        lambda: facts.resolve_interactions(silver["stg_interaction"], known),
        lambda sound: facts.load_interactions(sound, None),
        of_refused,
        dim_client=dim_client,
    )
    stored = _count_rows({t: tables.read("gold", t) for t in GOLD_TABLES})
    refused = _count_rows({t: tables.read("quarantine", t) for t in GOLD_TABLES[1:]}, "quarantined_rows")
    return stored.join(refused, "table_name", "left").fillna(0, "quarantined_rows")


def written_tables(tables: ResumableTables) -> DataFrame:
    """Row count of each bronze, silver and gold table of a resumable load, and the run that wrote it."""
    published = tables.published().filter("layer != 'quarantine'").select("layer", "table_name", F.col("run").alias("written_by_run"))
    counts = [
        _count_rows({table: tables.read(layer, table)}).withColumn("layer", F.lit(layer))
        for layer, table in tables.paths
        if layer != "quarantine"
    ]
    return published.join(reduce(DataFrame.unionByName, counts), ["layer", "table_name"]).select(
        "layer", "table_name", "row_count", "written_by_run"
    )


def verify_layers(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the nine silver and gold tables under ``root``; NULL for a table that was not written."""
    parts = []
    for layer, tables in (("silver", staging.SILVER_TABLES), ("gold", GOLD_TABLES)):
        for t in tables:
            table = stored_table(spark, layer_path(root, layer, t))
            count = F.count(F.lit(1)) if table is not None else F.max(F.lit(None).cast("long"))
            rows = table if table is not None else spark.range(1)
            parts.append(rows.agg(count.alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- incremental deliveries


def screen_deliveries(deliveries: DataFrame, root: str) -> DataFrame:
    """Store deliveries split into sound rows and quarantined ones, and return counts per delivery.

    Rows are judged and written in one pass. ``screened_rows`` reads either part.
    """
    judged = screening.judge_deliveries(deliveries)
    passed = F.size("broken_rules") == 0
    path = layer_path(root, "bronze", "screened_deliveries")
    judged.withColumn("passed", passed).write.partitionBy("passed").parquet(path)
    return screening.screening_report(deliveries.sparkSession.read.schema(judged.schema).parquet(path))


def screened_rows(spark: SparkSession, root: str, passed: bool) -> DataFrame:
    """The rows that passed the screening as they were delivered, or the quarantined ones with their broken rules."""
    rows = spark.read.parquet(layer_path(root, "bronze", "screened_deliveries")).filter(F.col("passed") == passed)
    return rows.drop("passed", "broken_rules") if passed else rows.drop("passed")


@dataclass
class Warehouse:
    """A stored warehouse (read-only base tables) plus the additions of incremental loads.

    Fact tables may come from a ``MonthlyTable``, with its ``month`` column; a delivery is
    then compared with the facts of its own months only.
    """

    spark: SparkSession
    dim_client: DataFrame
    dim_product: DataFrame
    fact_transaction: DataFrame
    fact_interaction: DataFrame
    root: str

    def additions_path(self, table: str) -> str:
        return f"{self.root}/additions/{table}"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def completed(self) -> DataFrame:
        """Recorded deliveries: the latest load of each batch_number."""
        records = stored_table(self.spark, self.batches_path)
        if records is None:
            return self.spark.createDataFrame([], BATCH_RECORD_SCHEMA)
        latest = records.groupBy("batch_number").agg(F.max_by(F.struct(*records.columns), "load_id").alias("_r"))
        return latest.select("_r.*")

    def current(self, table: str, before: int | None = None) -> DataFrame:
        """The base table plus additions of completed deliveries, or of those before one."""
        base = getattr(self, table)
        added = stored_table(self.spark, self.additions_path(table))
        if added is None:
            return base
        done = self.completed().select("batch_number", "load_id")
        if before is not None:
            done = done.filter(F.col("batch_number") < before)
        added = added.join(done, ["batch_number", "load_id"], "left_semi")
        if "month" in base.columns:
            added = added.withColumn("month", month_of())
        return base.unionByName(added.select(*base.columns))


BATCH_REPORT_COLUMNS = (
    "batch_number", "rows_read", "clients_added", "accounts_added", "transactions_added", "interactions_added"
)
BATCH_RECORD_SCHEMA = (
    "batch_number int, rows_read bigint, clients_added bigint, accounts_added bigint, "
    "transactions_added bigint, interactions_added bigint, load_id string"
)


def _first_batch_only(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` from the earliest delivery in which their ``keys`` value appears.

    The earliest delivery per value is an aggregate joined back, not a window,
    so a value repeated across a third of the rows is reduced map-side.
    """
    first = df.groupBy(*keys).agg(F.min("batch_number").alias("_first"))
    first = first.select(*[F.col(k).alias(f"_f{i}") for i, k in enumerate(keys)], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_f{i}")) for i, k in enumerate(keys)]
    joined = df.join(first, cond)
    return joined.filter(F.col("batch_number") == F.col("_first")).select(*df.columns)


def _increment_additions(wh: Warehouse, inc: DataFrame, first_delivery: int) -> dict[str, DataFrame]:
    """Additions of a run of consecutive deliveries, computed together.

    Equivalent to loading the deliveries one by one: a new client or account
    takes its values from the first delivery that names it, an account's key
    is visible to transactions from that delivery on, and a fact is added in
    the first delivery that carries it (all its copies there) unless the
    warehouse already holds it.
    """
    spark = wh.spark
    d0 = wh.current("dim_client", first_delivery)
    p0 = wh.current("dim_product", first_delivery)
    t0 = wh.current("fact_transaction", first_delivery)
    i0 = wh.current("fact_interaction", first_delivery)

    # clients: staged and cleansed per delivery, values from the first delivery naming them
    cleansed = dimensions.cleanse_clients(staging.stage_clients(inc, ["batch_number"]), keep=["batch_number"])
    new_clients = cleansed.join(d0.select("client_number"), "client_number", "left_anti")
    values = [c for c in DIM_CLIENT_COLUMNS if c not in ("client_key", "client_number")]
    first = new_clients.groupBy("client_number").agg(
        F.min("batch_number").alias("batch_number"),
        F.min_by(F.struct(*values), "batch_number").alias("_v"),
    )
    first = first.select("batch_number", "client_number", *[F.col(f"_v.{c}").alias(c) for c in values])
    client_adds = dimensions.assign_surrogate_keys(
        first, "client_key", ["batch_number", "client_number"], d0
    ).select("batch_number", *DIM_CLIENT_COLUMNS)

    # accounts: the first delivery enrolling them; the Unknown member if the base lacks it
    enrolled = dimensions.cleanse_products(inc.filter(event_kind() == F.lit(ENROLLMENT)), keep=["batch_number"])
    new_rows = enrolled.join(p0.select("account_number"), "account_number", "left_anti")
    new_rows = _first_batch_only(new_rows, ["account_number"])
    unknown = dimensions.unknown_member(p0, spark).withColumn("batch_number", F.lit(first_delivery))
    with_unknown = p0.select(*DIM_PRODUCT_COLUMNS).unionByName(unknown.select(*DIM_PRODUCT_COLUMNS))
    order = ["batch_number", *[F.col(c).asc_nulls_first() for c in PRODUCT_VALUE_COLUMNS]]
    product_adds = dimensions.assign_surrogate_keys(new_rows, "product_key", order, with_unknown).select(
        "batch_number", *DIM_PRODUCT_COLUMNS
    )
    product_adds = unknown.select("batch_number", *DIM_PRODUCT_COLUMNS).unionByName(product_adds)

    dim_client = d0.select("client_number", "client_key").unionByName(
        client_adds.select("client_number", "client_key")
    )
    unknown_key = (
        p0.select("account_number", "product_key")
        .unionByName(product_adds.select("account_number", "product_key"))
        .filter(F.col("account_number") == F.lit(dimensions.UNKNOWN_ACCOUNT))
        .agg(F.max("product_key"))
        .scalar()
    )

    # transactions: account keys visible from the delivery that added them
    typed = facts.typed_transactions(inc.filter(event_kind() == F.lit(TRANSACTION)), keep=["batch_number"])
    with_client = typed.join(dim_client, "client_number")
    lookup = p0.select("account_number", "product_key", F.lit(None).cast("int").alias("_from")).unionByName(
        product_adds.select("account_number", "product_key", F.col("batch_number").alias("_from"))
    ).withColumnRenamed("account_number", "_acct")
    visible = (F.col("account_number") == F.col("_acct")) & (
        F.col("_from").isNull() | (F.col("_from") <= F.col("batch_number"))
    )
    resolved = with_client.join(lookup, visible, "left").select(
        "batch_number",
        "client_key",
        F.coalesce(F.col("product_key"), unknown_key).alias("product_key"),
        "date_key",
        "transaction_type",
        "channel",
        "amount",
    )
    unseen = facts.unseen_transactions(resolved, t0)
    match = unseen.select("*", *facts.transaction_match_key("_k_"))
    kept = _first_batch_only(match, [f"_k_{c}" for c in facts.TRANSACTION_VALUES]).select(*resolved.columns)
    kept = kept.withColumn("_tie", F.monotonically_increasing_id())
    order = ["batch_number", *[F.col(c).asc_nulls_first() for c in facts.TRANSACTION_VALUES], "_tie"]
    transaction_adds = dimensions.assign_surrogate_keys(kept, "transaction_key", order, t0).select(
        "batch_number", *facts.FACT_TRANSACTION_COLUMNS
    )

    # interactions: distinct per delivery, added in the first delivery carrying them
    typed_i = facts.typed_interactions(
        inc.filter(event_kind() == F.lit(INTERACTION)), keep=["batch_number"]
    ).distinct()
    resolved_i = typed_i.join(dim_client, "client_number").select("batch_number", *facts.INTERACTION_VALUES)
    unseen_i = facts.unseen_interactions(resolved_i, i0)
    first_i = unseen_i.groupBy(*facts.INTERACTION_VALUES).agg(F.min("batch_number").alias("batch_number"))
    order = ["batch_number", *[F.col(c).asc_nulls_first() for c in facts.INTERACTION_VALUES]]
    interaction_adds = dimensions.assign_surrogate_keys(first_i, "interaction_key", order, i0).select(
        "batch_number", *facts.FACT_INTERACTION_COLUMNS
    )

    return {
        "dim_client": client_adds,
        "dim_product": product_adds,
        "fact_transaction": transaction_adds,
        "fact_interaction": interaction_adds,
    }


def _check_additions(wh: Warehouse, adds: dict[str, DataFrame], first_delivery: int) -> None:
    """Raise when additions break a key rule: a new member in several versions, say, or a fact without its client."""
    dims = {}
    for table, key in (("dim_client", "client_key"), ("dim_product", "product_key")):
        dims[table] = wh.current(table, first_delivery).select(key).unionByName(adds[table].select(key))
    for table, rows in adds.items():
        constraints.assert_valid(table, constraints.key_checks(table, rows, **dims))


def load_increment(
    wh: Warehouse, increments: DataFrame, deliveries_per_step: int | None = None
) -> DataFrame:
    """Apply every delivery that is not recorded as loaded in full, in delivery order.

    A delivery is complete when as many rows were loaded as have arrived. If one
    has grown since, it is loaded again with all that follow it, and the newest
    record of a delivery says which additions count. Pending deliveries are
    processed together, or ``deliveries_per_step`` at a time. Nothing is written
    when additions break a key rule. Returns one report row per
    recorded delivery.
    """
    spark = wh.spark
    ensure_checkpoint_dir(spark)
    done = wh.completed().select("batch_number", "rows_read")
    arrived = increments.groupBy("batch_number").agg(F.count(F.lit(1)).alias("_arrived"))
    states = arrived.join(done, "batch_number", "left").orderBy("batch_number").collect()
    first = next((i for i, r in enumerate(states) if r["_arrived"] != r["rows_read"]), len(states))
    pending = [r["batch_number"] for r in states[first:]]
    step = deliveries_per_step or max(len(pending), 1)
    for i in range(0, len(pending), step):
        chunk = pending[i : i + step]
        load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        inc = increments.filter(F.col("batch_number").isin(chunk))
        adds = {t: df.checkpoint(eager=True) for t, df in _increment_additions(wh, inc, chunk[0]).items()}
        _check_additions(wh, adds, chunk[0])
        for table, df in adds.items():
            df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("batch_number").parquet(wh.additions_path(table))
        report = inc.groupBy("batch_number").agg(F.count(F.lit(1)).alias("rows_read"))
        for table, name in (
            ("dim_client", "clients_added"),
            ("dim_product", "accounts_added"),
            ("fact_transaction", "transactions_added"),
            ("fact_interaction", "interactions_added"),
        ):
            added = adds[table].groupBy("batch_number").agg(F.count(F.lit(1)).alias(name))
            report = report.join(added, "batch_number", "left")
        report = report.select(
            F.col("batch_number").cast("int"),
            "rows_read",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("clients_added", "accounts_added", "transactions_added", "interactions_added")
            ],
        )
        report.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(wh.batches_path)
    return wh.completed().select(*BATCH_REPORT_COLUMNS).orderBy("batch_number")
