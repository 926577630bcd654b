"""Physical plans: no Python in the hot path, no Cartesian products, pushed-down scans."""

import pytest

from shelfwatch import runs

from .conftest import data_dir

NO_WRITE = [
    "flagged_listings",
    "unlink_events",
    "recent_auto_links",
    "hash_sample_auto_links",
    "brand_market_share_week",
    "brand_share_change_all",
    "brand_share_alerts",
    "gained_stores",
    "lost_stores",
    "brand_activity_span",
    "top_brands_current_week",
    "weekly_brand_share_history",
    "brand_store_reach",
    "approx_brand_store_reach",
    "brand_state_first_link",
    "brand_category_first_link",
    "new_brand_states",
    "new_brand_categories",
    "new_brand_state_category",
    "brand_name_collisions",
    "chain_sizes",
    "new_stores",
    "state_trailing_sales",
    "store_activity_30d",
    "new_store_alerts",
    "new_store_scorecard",
    "new_store_alerts_true_demo",
    "store_onboarding_lag",
    "store_weekly_sales_change",
    "store_daily_sales",
    "receipt_totals",
    "daily_fact_reconciliation",
    "delivery_share_by_state_week",
    "demographic_coverage_by_state",
    "approx_receipts_per_store",
    "approx_shoppers_per_state_week",
    "approx_receipt_value_quantiles",
    "flagged_listing_backlog",
    "flags_by_reviewer_domain",
    "unlink_rate_by_user",
    "unlinks_by_source_week",
    "listing_last_action",
    "autolinker_unlink_rate",
    "category_prediction_mismatch",
    "link_coverage_by_store",
    "join_coverage_audit",
    "staging_duplicate_audit",
    "report_manifest",
    "brand_share_alert_drivers",
    "brand_share_alerts_by_id",
    "catalog_link_suggestions",
    "brand_trial_repeat",
    "brand_switching",
    "new_store_origins",
    "store_feed_gaps",
    "listing_state_as_of",
    "brand_affinity",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_WRITE)
def test_plan_has_no_python_or_cartesian_steps(spark, name):
    plan = _plan(getattr(runs, name)(spark, str(data_dir() / "sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"
    assert "SinglePartition" not in plan or name in {"hash_sample_auto_links", "report_manifest", "join_coverage_audit", "staging_duplicate_audit"}


@pytest.mark.parametrize(
    "name,column",
    [
        ("new_store_alerts", "transaction_date_local"),
        ("state_trailing_sales", "transaction_date_local"),
        ("gained_stores", "transaction_date_local"),
        ("brand_share_alerts", "sold_on"),
        ("unlink_events", "eventdatepst"),
        ("flagged_listings", "flagged_date"),
        ("recent_auto_links", "link_date_filled"),
    ],
)
def test_date_bounds_reach_the_parquet_scan(spark, name, column):
    plan = _plan(getattr(runs, name)(spark, str(data_dir() / "sf0.01")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and column in line]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed), plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(runs.state_trailing_sales(spark, str(data_dir() / "sf0.01")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("customer_key" not in line and "receipt_id" not in line for line in schemas)


def test_sample_is_a_top_k_not_a_full_sort(spark):
    plan = _plan(runs.hash_sample_auto_links(spark, str(data_dir() / "sf0.01")))
    assert "TakeOrderedAndProject" in plan
