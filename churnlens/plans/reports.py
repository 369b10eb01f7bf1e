"""Report jobs over the raw tables and over churn panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import activity, features, integrity, reports, summary
from churnlens.plans import params as P
from churnlens.plans.panel import churn_training_table, panel_dates
from churnlens.session import new_run_dir
from churnlens.sources.storage import table_path
from churnlens.sources.tables import dated_query, load_shop_tables, read_table


def purchase_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase over all orders, to pick dates whose label window has data."""
    return summary.purchase_date_range(read_table(spark, data_dir, "shop_orders"))


def panel_dates_present(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    return summary.panel_dates_present(churn_training_table(spark, data_dir, start, end))


def churn_rate_by_ref_date(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    return summary.churn_rate_by_ref_date(churn_training_table(spark, data_dir, start, end))


def panel_preview(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                  n: int = 5) -> DataFrame:
    return summary.panel_preview(churn_training_table(spark, data_dir, start, end), n)


def churned_revenue_by_ref_date(spark: SparkSession, data_dir: str, start=P.PANEL_START,
                                end=P.PANEL_END) -> DataFrame:
    return summary.churned_revenue_by_ref_date(churn_training_table(spark, data_dir, start, end))


def monthly_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_active_sellers(load_shop_tables(spark, data_dir))


def approx_monthly_active_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_monthly_active_sellers(load_shop_tables(spark, data_dir))


def approx_seller_revenue_quantiles(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    tables = load_shop_tables(spark, data_dir)
    return reports.revenue_quantiles(features.seller_feature_snapshot(spark, tables, d))


def top_sellers_by_revenue(spark: SparkSession, data_dir: str, d=P.REF_DATE, k: int = 10) -> DataFrame:
    tables = load_shop_tables(spark, data_dir)
    return reports.top_sellers_by_revenue(features.seller_feature_snapshot(spark, tables, d), k)


def late_delivery_rate_by_seller(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return reports.late_delivery_rate_by_seller(load_shop_tables(spark, data_dir), d)


def revenue_by_state_and_category(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return reports.revenue_by_state_and_category(load_shop_tables(spark, data_dir), d)


def seller_first_sale_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_first_sale_cohorts(load_shop_tables(spark, data_dir))


# Delivered lines of the six months before :d by seller state, and those handed to the carrier late.
# The start of the six months keeps the day of :d, spilling over short months.
LATE_HAND_OVERS = """
    WITH lines AS (
        SELECT DISTINCT i.*, o.shipped_at
        FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
        WHERE o.status = 'delivered' AND o.purchased_at < :d
          AND o.purchased_at >= date_add(add_months(trunc(:d, 'month'), -6), dayofmonth(:d) - 1)
    ), places AS (SELECT seller_id, min(state) AS state FROM sellers GROUP BY seller_id)
    SELECT p.state, count(*) AS lines, count_if(l.shipped_at > l.shipping_limit_at) AS late_lines
    FROM lines l LEFT JOIN places p ON p.seller_id = l.seller_id
    GROUP BY p.state
"""


def dated_sql_report(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                     sql: str = LATE_HAND_OVERS) -> DataFrame:
    """Results of SQL text with a date parameter `:d`, for every monthly date; by default late hand-overs."""
    return dated_query(spark, data_dir, sql, panel_dates(start, end))


def window_bounds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.window_bounds_by_day(read_table(spark, data_dir, "shop_orders"))


def late_delivery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_delivery_flags(read_table(spark, data_dir, "shop_orders"))


def data_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.data_integrity_report(load_shop_tables(spark, data_dir))


def seller_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.seller_duplicate_impact(read_table(spark, data_dir, "sellers"))


def seller_churn_by_state(spark: SparkSession, data_dir: str, start=P.PANEL_START,
                          end=P.PANEL_END) -> DataFrame:
    """Churn rate per seller state and reference date, to see where sellers leave."""
    panel = churn_training_table(spark, data_dir, start, end)
    return summary.churn_by_state(panel, read_table(spark, data_dir, "sellers"))


def seller_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's unbroken runs of months with delivered sales, and the pauses between them."""
    return activity.activity_spells(load_shop_tables(spark, data_dir))


def time_to_next_order(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END) -> DataFrame:
    """How likely an active seller is still without a new order after so many days."""
    return activity.time_to_next_order(spark, load_shop_tables(spark, data_dir), panel_dates(start, end))


def sales_counts_for_spans(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sellers, products and orders with delivered sales in every span of months, from saved monthly summaries."""
    path = table_path(store or new_run_dir(spark, "sales_counts_for_spans"), "monthly_counts")
    activity.save_monthly_counts(load_shop_tables(spark, data_dir), path)
    return activity.counts_for_spans(spark, path)
