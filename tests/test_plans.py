"""Physical plans: one shuffle per version collapse, pushdown, pruning, no Python, no pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import business, health, mirror_jobs, quality_jobs
from tidemark.plans.mirror import ShopMirror


def _plan(df) -> str:
    """The whole physical plan; by default Spark cuts the list of pushed filters short."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_is_one_shuffle_with_a_partial_limit(spark, small_root):
    text = _plan(ShopMirror(spark, small_root).current("orders"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_feed_filters_reach_the_scan(spark, small_root):
    text = _plan(ShopMirror(spark, small_root).current("customers"))
    assert "EqualTo(_table,public.customers)" in text
    assert "GreaterThan(_lsn," in text


def test_only_needed_columns_are_read(spark, small_root):
    df = ShopMirror(spark, small_root).current("orders").select("order_id", "status")
    text = _plan(df)
    snapshot_scan = [line for line in text.splitlines() if "src_orders" in line][0]
    assert "created_at" not in snapshot_scan and "customer_id" not in snapshot_scan


def test_value_filters_stay_above_the_collapse(spark, small_root):
    cancelled = ShopMirror(spark, small_root).current("orders").where(F.col("status") == "cancelled")
    text = _plan(cancelled)
    assert "EqualTo(status,cancelled)" not in text


_JOBS = [
    business.orders_enriched, business.customer_ltv, business.daily_revenue_by_category,
    business.monthly_revenue_by_category, business.overcount_audit, business.distinct_buyers_per_product,
    health.row_sync_lag, health.refresh_health, health.refresh_failure_streaks, health.backlog_size,
    mirror_jobs.price_change_history, mirror_jobs.order_status_transitions, mirror_jobs.hot_key_versions,
    mirror_jobs.customer_version_history, mirror_jobs.insert_test_order,
    quality_jobs.check_constraints, quality_jobs.orphan_rows, quality_jobs.revenue_restatements,
    quality_jobs.quarantine_bad_changes, quality_jobs.propagation_check,
]


@pytest.mark.parametrize("job", _JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pair_generation(spark, small_root, job):
    text = _plan(job(spark, small_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_ordered_history_windows_partition_by_segment(spark, small_root):
    # The previous-price window must not partition by product alone: one
    # product holds a large share of all versions.
    text = _plan(mirror_jobs.price_change_history(spark, small_root))
    windows = [line for line in text.splitlines() if "Window [" in line and "lag(" in line]
    assert windows and all("_seg" in line for line in windows)


def test_hot_key_counts_spread_the_key_before_combining(spark, small_root):
    text = _plan(mirror_jobs.hot_key_versions(spark, small_root))
    assert "hashpartitioning(table_name" in text and "_version" in text.split("hashpartitioning(table_name")[1]


def test_a_payload_is_parsed_once_for_all_its_checks(spark, small_root):
    assert _plan(ShopMirror(spark, small_root).delivered("customers")).count("parseJson(") == 1
