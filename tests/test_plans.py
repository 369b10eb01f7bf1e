"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest

from churnlens.plans import feed, panel, reports

from tests.conftest import data_root

READ_ONLY_JOBS = [
    panel.seller_feature_snapshot, panel.churn_training_table, panel.snapshots_for_many_dates,
    panel.sale_lines, panel.active_sellers_at, panel.churn_labels_at, panel.seller_recency_at,
    reports.monthly_active_sellers, reports.late_delivery_rate_by_seller, reports.data_integrity_report,
    reports.seller_first_sale_cohorts, reports.revenue_by_state_and_category,
    reports.churn_rate_by_ref_date, feed.status_transitions, feed.feed_arrival_lag,
    feed.feed_status_conflicts, feed.order_status_as_of,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark):
    # Show whole filter lists in plan strings instead of a truncated prefix.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda f: f.__name__)
def test_no_pairwise_joins(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_panel_pushes_date_bounds_and_prunes_columns(spark, data_dir):
    plan = physical_plan(panel.churn_training_table(spark, data_dir))
    orders_scan = [line for line in plan.split("\n") if "shop_orders.parquet" in line][0]
    assert "GreaterThanOrEqual(purchased_at" in orders_scan and "LessThan(purchased_at" in orders_scan
    assert "ReadSchema: struct<order_id:bigint,status:string,purchased_at:timestamp_ntz>" in orders_scan
    items_scan = [line for line in plan.split("\n") if "order_items.parquet" in line][0]
    assert "shipping_limit_at" not in items_scan and "line_no" not in items_scan


def test_snapshot_pushes_the_status_filter(spark, data_dir):
    plan = physical_plan(panel.seller_feature_snapshot(spark, data_dir))
    orders_scan = [line for line in plan.split("\n") if "shop_orders.parquet" in line][0]
    assert "EqualTo(status,delivered)" in orders_scan
