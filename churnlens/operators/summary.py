"""Summaries of the orders and of a churn panel: coverage, dates, base rates, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import PANEL_COLUMNS


def purchase_date_range(orders: DataFrame) -> DataFrame:
    """First and last purchase time over orders of every status."""
    return orders.agg(F.min("purchased_at").alias("first_purchase_at"),
                      F.max("purchased_at").alias("last_purchase_at"))


def panel_dates_present(panel: DataFrame) -> DataFrame:
    """Reference dates present in a panel with their row counts (null seller included)."""
    return panel.groupBy("ref_date").agg(F.count(F.lit(1)).alias("panel_rows"))


def churn_rate_by_ref_date(panel: DataFrame) -> DataFrame:
    """Rows, churned rows and their ratio per ref_date, plus a total row with ref_date null."""
    rolled = panel.rollup("ref_date").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.coalesce(F.sum(F.col("churned").cast("long")), F.lit(0).cast("long")).alias("churned"))
    return rolled.select("ref_date", "sellers", "churned",
                         F.try_divide(F.col("churned").cast("double"), F.col("sellers")).alias("churn_rate"))


def churn_rate(panel: DataFrame) -> DataFrame:
    """Mean label over all seller-month rows of a panel."""
    return panel.agg(F.avg(F.col("churned").cast("double")).alias("churn_rate"))


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """First n rows by ref_date, then seller_id with the null seller first."""
    if n < 0:
        raise ValueError("n must not be negative")
    ordered = panel.orderBy(F.col("ref_date").asc(), F.col("seller_id").asc_nulls_first())
    return ordered.limit(n).select(*PANEL_COLUMNS)


def churned_revenue_by_ref_date(panel: DataFrame) -> DataFrame:
    """Six-month revenue of churned sellers against all active revenue, per ref_date."""
    grouped = panel.groupBy("ref_date").agg(
        F.sum("revenue").alias("active_revenue"),
        F.sum(F.when(F.col("churned") == 1, F.col("revenue"))).alias("churned_revenue"))
    share = F.when(F.col("active_revenue") != 0,
                   F.try_divide(F.col("churned_revenue"), F.col("active_revenue")))
    return grouped.select("ref_date", "active_revenue", "churned_revenue", share.alias("churned_share"))


def stack_panels(*panels: DataFrame) -> DataFrame:
    """Union panels built in separate runs by column name, keeping every row."""
    if not panels:
        raise ValueError("at least one panel is required")
    out = panels[0].select(*PANEL_COLUMNS)
    for p in panels[1:]:
        out = out.unionByName(p.select(*PANEL_COLUMNS))
    return out


def churn_by_state(panel: DataFrame, sellers: DataFrame) -> DataFrame:
    """Panel rows, churned rows and churn rate per (ref_date, seller state).

    Sellers are reduced to one state per seller_id first (reload copies are
    identical), so the lookup never multiplies panel rows; the null seller and
    sellers missing from the table fall under a null state.
    """
    states = sellers.groupBy("seller_id").agg(F.min("state").alias("state"))
    joined = panel.select("ref_date", "seller_id", "churned").join(states, "seller_id", "left")
    grouped = joined.groupBy("ref_date", "state").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum(F.col("churned").cast("long")).alias("churned"))
    return grouped.select("ref_date", "state", "sellers", "churned",
                          (F.col("churned") / F.col("sellers")).cast("double").alias("churn_rate"))
