"""Physical plans stay distributed: no Cartesian products, nested-loop joins or Python evaluation."""

from __future__ import annotations

import os

import pytest

from tellerflow.plans import jobs

from .conftest import data_root

PLANNED = [
    "province_share", "age_bands", "monthly_signups", "problem_customers", "product_holders",
    "multi_product_customers", "balance_by_product", "cross_sell_list", "credit_utilisation",
    "monthly_transaction_value", "channel_usage", "active_customers", "top_customers",
    "interactions_per_customer", "interaction_channels", "resolution_rate", "lifecycle_segments",
    "engagement_vs_value", "monthly_retention", "transaction_spikes", "active_customers_any_event",
    "leading_channels", "signup_trend", "seasonal_index", "resolution_significance", "duplicate_identities",
    "approx_value_quantiles", "approx_heavy_accounts", "profile_event_summary", "profile_orphan_accounts",
    "profile_owner_mismatch", "profile_product_mismatch", "profile_attribute_conflicts",
    "profile_duplicate_rows", "profile_formats", "resolve_transactions", "resolve_interactions",
    "cleanse_clients", "check_constraints",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
