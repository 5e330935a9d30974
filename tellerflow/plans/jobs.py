"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job reads the tables it needs from ``<data_dir>/<table>.parquet`` and returns
the result DataFrame lazily. Jobs that write tables (loads, streams, quality
reports) write into a fresh run folder under the session's shared root (see
``tellerflow.sources.storage``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerflow.operators import constraints, dimensions, facts, history, identity, learning, merging, profiling, relinking, staging
from tellerflow.plans import analytics, answers, evidence, loads, reconciliation, reloading, reporting
from tellerflow.sources.extract import read_extract, read_increments
from tellerflow.sources.months import MonthlyTable
from tellerflow.sources.storage import new_run_dir, read_layer, read_table, table_path, write_layer
from tellerflow.sources.tables import ResumableTables
from tellerflow.streaming import increments


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, table_path(data_dir, "activity_extract"))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- profiling of the extract


def profile_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_row_count(_extract(spark, data_dir))


def profile_event_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_event_types(_extract(spark, data_dir))


def profile_distinct_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_distinct_clients(_extract(spark, data_dir))


def profile_missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_missing_keys(_extract(spark, data_dir))


def profile_missing_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_missing_attributes(_extract(spark, data_dir))


def profile_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_gender(_extract(spark, data_dir))


def profile_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_province(_extract(spark, data_dir))


def profile_invalid_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_invalid_dates(_extract(spark, data_dir))


def profile_date_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_date_ranges(_extract(spark, data_dir))


def profile_events_before_signup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_events_before_signup(_extract(spark, data_dir))


def profile_enrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_enrollments(_extract(spark, data_dir))


def profile_duplicate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_duplicate_accounts(_extract(spark, data_dir))


def profile_orphan_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_orphan_accounts(_extract(spark, data_dir))


def profile_owner_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_owner_mismatch(_extract(spark, data_dir))


def profile_product_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_product_mismatch(_extract(spark, data_dir))


def profile_amount_signs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_amount_signs(_extract(spark, data_dir))


def profile_invalid_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_invalid_numbers(_extract(spark, data_dir))


def profile_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_interactions(_extract(spark, data_dir))


def profile_transaction_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_transaction_channels(_extract(spark, data_dir))


def profile_event_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_event_summary(_extract(spark, data_dir))


def profile_attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_attribute_conflicts(_extract(spark, data_dir))


def profile_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_duplicate_rows(_extract(spark, data_dir))


def profile_formats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_formats(_extract(spark, data_dir))


def approx_distinct_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_clients(_extract(spark, data_dir))


# ---------------------------------------------------------------- business questions on gold


def as_of_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.as_of_date(_t(spark, data_dir, "fact_transaction"))


def province_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.province_share(_t(spark, data_dir, "dim_client"))


def age_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.age_bands(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def monthly_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_signups(_t(spark, data_dir, "dim_client"))


def problem_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.problem_customers(_t(spark, data_dir, "dim_client"))


def product_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_holders(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product"))


def multi_product_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.multi_product_customers(
        _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product")
    )


def balance_by_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.balance_by_product(_t(spark, data_dir, "dim_product"))


def cross_sell_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cross_sell_count(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product"))


def cross_sell_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cross_sell_list(
        _t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product")
    )


def credit_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.credit_utilisation(_t(spark, data_dir, "dim_product"))


def monthly_transaction_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_transaction_value(_t(spark, data_dir, "fact_transaction"))


def channel_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.channel_usage(_t(spark, data_dir, "fact_transaction"))


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.active_customers(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_customers(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def interactions_per_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.interactions_per_customer(_t(spark, data_dir, "fact_interaction"))


def interaction_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.interaction_channels(_t(spark, data_dir, "fact_interaction"))


def resolution_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_rate(_t(spark, data_dir, "fact_interaction"))


def value_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.value_tiers(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def lifecycle_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lifecycle_segments(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def engagement_vs_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.engagement_vs_value(
        _t(spark, data_dir, "dim_client"),
        _t(spark, data_dir, "fact_transaction"),
        _t(spark, data_dir, "fact_interaction"),
    )


def monthly_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_retention(_t(spark, data_dir, "fact_transaction"))


def transaction_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.transaction_spikes(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product"))


def active_customers_any_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.active_customers_any_event(
        _t(spark, data_dir, "dim_client"),
        _t(spark, data_dir, "fact_transaction"),
        _t(spark, data_dir, "fact_interaction"),
    )


def leading_channels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.leading_channels(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "fact_interaction"))


def signup_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.signup_trend(_t(spark, data_dir, "dim_client"))


def seasonal_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seasonal_index(_t(spark, data_dir, "fact_transaction"))


def resolution_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_significance(_t(spark, data_dir, "fact_interaction"))


def duplicate_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_identities(_t(spark, data_dir, "dim_client"))


def identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_clusters(_t(spark, data_dir, "dim_client"))


def approx_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_value_quantiles(_t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"))


def approx_heavy_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_heavy_accounts(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product"))


# ---------------------------------------------------------------- staging, cleansing and loading


def _silver_job(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """Stage one silver table from the extract, store it (overwriting) and read it back."""
    root = new_run_dir(spark, name)
    write_layer(build(_extract(spark, data_dir)), root, "silver", name, "overwrite")
    return read_layer(spark, root, "silver", name)


def stage_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, "stg_client", staging.stage_clients)


def stage_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, "stg_product", staging.stage_products)


def stage_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, "stg_transaction", staging.stage_transactions)


def stage_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_job(spark, data_dir, "stg_interaction", staging.stage_interactions)


def land_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.land_extract(spark, table_path(data_dir, "activity_extract"), new_run_dir(spark, "land_extract"))


def stage_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stage_silver")
    return loads.stage_silver(spark, _extract(spark, data_dir), root)


def cleanse_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.cleanse_clients(staging.stage_clients(_extract(spark, data_dir)))


def cleanse_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.cleanse_products(staging.stage_products(_extract(spark, data_dir)))


def ensure_unknown_member_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.ensure_unknown_member(_t(spark, data_dir, "dim_product"))


def assign_surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cleansed = dimensions.cleanse_clients(staging.stage_clients(_extract(spark, data_dir)))
    return dimensions.new_client_keys(cleansed, _t(spark, data_dir, "dim_client"))


def _write_gold(
    spark: SparkSession, job: str, table: str, rows: DataFrame, existing: DataFrame | None = None, **dimensions: DataFrame
) -> DataFrame:
    """Check the key rules of ``table``, then write ``rows`` to a fresh run folder and read them back.

    ``existing`` rows that the new ones are added to are checked along with them.
    """
    rows = rows.checkpoint(eager=True)
    whole = rows if existing is None else existing.select(*rows.columns).unionByName(rows)
    constraints.assert_valid(table, constraints.key_checks(table, whole, **dimensions))
    root = new_run_dir(spark, job)
    write_layer(rows, root, "gold", table, "append")
    return read_layer(spark, root, "gold", table)


def load_client_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_client = _t(spark, data_dir, "dim_client")
    cleansed = dimensions.cleanse_clients(staging.stage_clients(_extract(spark, data_dir)))
    keys = dimensions.new_client_keys(cleansed, dim_client)
    added = keys.join(cleansed, "client_number").select(*dimensions.DIM_CLIENT_COLUMNS)
    return dim_client.select(*added.columns).unionByName(_write_gold(spark, "load_client_dimension", "dim_client", added, dim_client))


def load_product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New accounts appended after the constraint checks pass on the whole resulting dimension."""
    dim_product = _t(spark, data_dir, "dim_product")
    cleansed = dimensions.cleanse_products(staging.stage_products(_extract(spark, data_dir)))
    added = dimensions.new_products(cleansed, dim_product)
    return dim_product.select(*added.columns).unionByName(_write_gold(spark, "load_product_dimension", "dim_product", added, dim_product))


def resolve_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.resolve_transactions(
        staging.stage_transactions(_extract(spark, data_dir)),
        _t(spark, data_dir, "dim_client"),
        _t(spark, data_dir, "dim_product"),
    )


def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = {t: _t(spark, data_dir, t) for t in ("dim_client", "dim_product")}
    resolved = facts.resolve_transactions(staging.stage_transactions(_extract(spark, data_dir)), **dims)
    added = facts.load_transactions(resolved, _t(spark, data_dir, "fact_transaction"))
    return _write_gold(spark, "load_transactions", "fact_transaction", added, **dims)


def resolve_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.resolve_interactions(
        staging.stage_interactions(_extract(spark, data_dir)), _t(spark, data_dir, "dim_client")
    )


def load_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_client = _t(spark, data_dir, "dim_client")
    resolved = facts.resolve_interactions(staging.stage_interactions(_extract(spark, data_dir)), dim_client)
    added = facts.load_interactions(resolved, _t(spark, data_dir, "fact_interaction"))
    return _write_gold(spark, "load_interactions", "fact_interaction", added, dim_client=dim_client)


def check_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.check_constraints(
        _t(spark, data_dir, "dim_client"),
        _t(spark, data_dir, "dim_product"),
        _t(spark, data_dir, "fact_transaction"),
        _t(spark, data_dir, "fact_interaction"),
    )


def calendar_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the extract dated outside the calendar, per table and month."""
    extract = _extract(spark, data_dir)
    return constraints.calendar_coverage(
        facts.typed_transactions(staging.stage_transactions(extract)),
        facts.typed_interactions(staging.stage_interactions(extract)),
    )


def upsert_client_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the client dimension, written as a new version beside the old one."""
    cleansed = dimensions.cleanse_clients(staging.stage_clients(_extract(spark, data_dir)))
    upserted = dimensions.upsert_client_dimension(cleansed, _t(spark, data_dir, "dim_client"))
    return _write_gold(spark, "upsert_client_dimension", "dim_client", upserted)


def upsert_product_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 refresh of the product dimension from each account's latest enrollment, as a new version."""
    incoming = dimensions.latest_enrollments(_extract(spark, data_dir))
    upserted = dimensions.upsert_product_dimension(incoming, _t(spark, data_dir, "dim_product"))
    return _write_gold(spark, "upsert_product_dimension", "dim_product", upserted)


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the extract into a fresh warehouse; raises on the first broken rule."""
    return loads.build_warehouse(
        spark, table_path(data_dir, "activity_extract"), new_run_dir(spark, "build_warehouse")
    )


def resume_warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load that ends after its silver tables, and a second one that goes on from there."""
    source, root = table_path(data_dir, "activity_extract"), new_run_dir(spark, "resume_warehouse_load")
    loads.load_silver(spark, source, ResumableTables(spark, root, _extract(spark, data_dir)))
    resumed = ResumableTables(spark, root, _extract(spark, data_dir))
    loads.build_warehouse(spark, source, root, tables=resumed)
    return loads.written_tables(resumed)


def verify_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, then read back every silver and gold table it stored."""
    root = new_run_dir(spark, "verify_layers")
    loads.build_warehouse(spark, table_path(data_dir, "activity_extract"), root)
    return loads.verify_layers(spark, root)


def _warehouse(spark: SparkSession, data_dir: str, job: str) -> loads.Warehouse:
    """The stored warehouse, with a fresh run folder of ``job`` for additions."""
    tables = [_t(spark, data_dir, t) for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction")]
    return loads.Warehouse(spark, *tables, new_run_dir(spark, job))


def load_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "load_increment")
    return loads.load_increment(wh, read_increments(spark, table_path(data_dir, "extract_increments")))


def _stored(df: DataFrame, job: str, layer: str, table: str) -> DataFrame:
    """Write a table to a fresh run folder of ``job`` and read it back."""
    root = new_run_dir(df.sparkSession, job)
    write_layer(df, root, layer, table, "overwrite")
    return read_layer(df.sparkSession, root, layer, table)


def screen_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each delivery that would break a warehouse rule, set aside before loading."""
    deliveries = read_increments(spark, table_path(data_dir, "extract_increments"))
    return loads.screen_deliveries(deliveries, new_run_dir(spark, "screen_deliveries"))


def client_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each client's details across the deliveries, stored as a table."""
    deliveries = read_increments(spark, table_path(data_dir, "extract_increments"))
    versions = history.client_history(_t(spark, data_dir, "dim_client"), deliveries)
    return _stored(versions, "client_history", "gold", "client_history")


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, then account for every row of the extract."""
    root = new_run_dir(spark, "load_reconciliation")
    loads.build_warehouse(spark, table_path(data_dir, "activity_extract"), root)
    return reconciliation.load_reconciliation(spark, root)


def relink_unknown_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries, then repair the transactions whose account is known by now."""
    wh = _warehouse(spark, data_dir, "relink_unknown_accounts")
    deliveries = read_increments(spark, table_path(data_dir, "extract_increments"))
    loads.load_increment(wh, deliveries)
    rows = _extract(spark, data_dir).unionByName(deliveries.drop("batch_number", "received_at"))
    stored = wh.current("fact_transaction")
    handled = relinking.relink_unknown_accounts(
        facts.typed_transactions(staging.stage_transactions(rows)),
        wh.current("dim_client"),
        wh.current("dim_product"),
        stored,
    )
    write_layer(handled, wh.root, "repair", "relinked_transactions")
    handled = read_layer(spark, wh.root, "repair", "relinked_transactions")
    write_layer(relinking.repaired_transactions(stored, handled), wh.root, "gold", "fact_transaction")
    return handled.select(*relinking.RELINK_COLUMNS)


def reload_changed_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both fact tables by month, then bring the months that differ from the extract in line with it."""
    root, extract = new_run_dir(spark, "reload_changed_months"), _extract(spark, data_dir)
    dims = {t: _t(spark, data_dir, t) for t in ("dim_client", "dim_product")}
    sources = {
        "fact_transaction": facts.resolve_transactions(staging.stage_transactions(extract), **dims),
        "fact_interaction": facts.resolve_interactions(staging.stage_interactions(extract), dims["dim_client"]),
    }

    def reload(table: str) -> DataFrame:
        loaded = _t(spark, data_dir, table)
        stored = MonthlyTable(spark, root, table, loaded.schema)
        stored.write(loaded)
        return reloading.reload_changed_months(table, stored, reloading.in_calendar(sources[table]), **dims)

    return reload("fact_transaction").unionByName(reload("fact_interaction"))


def merge_duplicate_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse with one client for each person, and what each removed client number became."""
    dim_client, root = _t(spark, data_dir, "dim_client"), new_run_dir(spark, "merge_duplicate_clients")
    clusters = identity.identity_clusters(dim_client).select("client_number", "cluster_id").checkpoint()
    people = merging.merged_people(dim_client, clusters).checkpoint()
    moves = merging.client_moves(dim_client, clusters, people).checkpoint()

    def keep(table: str, rows: DataFrame, **dims: DataFrame) -> DataFrame:
        rows = rows.checkpoint()
        constraints.assert_valid(table, constraints.key_checks(table, rows, **dims))
        write_layer(rows, root, "gold", table, "append")
        return read_layer(spark, root, "gold", table)

    clients = keep("dim_client", merging.merged_dimension(dim_client, moves, people))
    write_layer(moves.filter("client_key <> survivor_key"), root, "repair", "merged_clients", "append")
    moved = merging.moved_facts(_t(spark, data_dir, "fact_transaction"), moves).drop("survivor_key")
    transactions = keep("fact_transaction", moved, dim_client=clients)
    moved = merging.moved_facts(_t(spark, data_dir, "fact_interaction"), moves)
    merged = merging.merged_interactions(moved).checkpoint()
    keep("fact_interaction", merging.all_interactions(moved, merged), dim_client=clients)
    return merging.merge_report(people, transactions, merged)


def fraud_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("fact_transaction", "dim_product", "dim_client", "fact_interaction", "fraud_labels")
    return evidence.fraud_evidence(*[_t(spark, data_dir, t) for t in tables])


def answer_business_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business question answered in one run, with all figures in one stored report."""
    tables = {t: _t(spark, data_dir, t) for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction")}
    return answers.answer_business_questions(tables, new_run_dir(spark, "answer_business_questions"))


def monthly_account_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = reporting.monthly_account_snapshot(_t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product"))
    return _stored(snapshot, "monthly_account_snapshot", "reports", "monthly_account_snapshot")


def client_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, t) for t in ("dim_client", "dim_product", "fact_transaction", "fact_interaction")]
    return _stored(reporting.client_overview(*tables), "client_overview", "reports", "client_overview")


def profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scalar quality measures of the extract, stored as a data quality table."""
    root = new_run_dir(spark, "profile_report")
    write_layer(profiling.profile_report(_extract(spark, data_dir)), root, "quality", "profile_report", "overwrite")
    return read_layer(spark, root, "quality", "profile_report")


# ---------------------------------------------------------------- deliveries as a stream


def _deliveries(data_dir: str) -> str:
    """The delivered extract files, as a path pattern a file stream can follow."""
    return f"{data_dir.rstrip('/')}/extract_increments*.parquet"


def stream_increments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "stream_increments")
    return increments.stream_increments(spark, _deliveries(data_dir), wh)


def stream_channel_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return increments.stream_channel_totals(spark, _deliveries(data_dir), new_run_dir(spark, "stream_channel_totals"))


def stream_late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return increments.stream_late_rows(spark, _deliveries(data_dir), new_run_dir(spark, "stream_late_rows"))


# ---------------------------------------------------------------- learned jobs


def fraud_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.fraud_classifier(
        _t(spark, data_dir, "fraud_labels"), _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product")
    )


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.churn_model(
        _t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "fact_interaction")
    )


def churn_model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.churn_model_backtest(
        _t(spark, data_dir, "dim_client"), _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "fact_interaction")
    )


def customer_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.customer_clusters(
        _t(spark, data_dir, "dim_client"),
        _t(spark, data_dir, "fact_transaction"),
        _t(spark, data_dir, "fact_interaction"),
        _t(spark, data_dir, "dim_product"),
    )


def fraud_model_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.fraud_model_quality(
        _t(spark, data_dir, "fraud_labels"), _t(spark, data_dir, "fact_transaction"), _t(spark, data_dir, "dim_product")
    )
