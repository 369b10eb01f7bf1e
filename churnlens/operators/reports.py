"""Seller activity reports over the raw tables: monthly activity, cohorts, rankings, delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date, shift_months, shift_months_value
from churnlens.functions.flags import late_delivery_flag
from churnlens.operators.sales import purchased_between, with_status
from churnlens.sources.tables import ShopTables


def delivered_lines(tables: ShopTables, status: str = "delivered") -> DataFrame:
    """Lines of orders with the given status; orders without lines are left out."""
    orders = with_status(tables.orders, status).select("order_id", "purchased_at")
    items = tables.items.select("order_id", "seller_id", "price")
    return orders.join(items, "order_id", "inner")


def monthly_active_sellers(tables: ShopTables) -> DataFrame:
    """Per calendar month of purchase: distinct sellers, distinct orders and revenue."""
    lines = delivered_lines(tables).withColumn("month", F.trunc("purchased_at", "month"))
    return lines.groupBy("month").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("double").alias("revenue"))


def approx_monthly_active_sellers(tables: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Monthly distinct sellers and orders estimated with HyperLogLog++ sketches.

    The sketches merge across partitions in fixed memory, so history of any
    length costs one pass and no distinct shuffle.
    """
    lines = delivered_lines(tables).withColumn("month", F.trunc("purchased_at", "month"))
    return lines.groupBy("month").agg(
        F.approx_count_distinct("seller_id", rsd).alias("sellers"),
        F.approx_count_distinct("order_id", rsd).alias("orders"))


def revenue_quantiles(snapshot: DataFrame, quantiles=(0.25, 0.5, 0.75),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of seller revenue (rank error about count / accuracy)."""
    values = snapshot.where(F.col("seller_id").isNotNull() & F.col("revenue").isNotNull())
    qs = [float(q) for q in quantiles]
    agg = values.agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value"))


def top_sellers_by_revenue(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue; ties go to the smaller seller_id."""
    if k < 0:
        raise ValueError("k must not be negative")
    candidates = snapshot.where(F.col("seller_id").isNotNull() & F.col("revenue").isNotNull())
    top = candidates.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(k)
    rank = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("position"),
                      "seller_id", "revenue", "order_count")


def late_delivery_rate_by_seller(tables: ShopTables, d, lookback: int = 6,
                                 status: str = "delivered") -> DataFrame:
    """Share of each seller's delivered orders in the look-back that arrived late."""
    d = parse_date(d)
    orders = with_status(purchased_between(tables.orders, shift_months_value(d, -lookback), d), status)
    orders = orders.select("order_id", late_delivery_flag().alias("late"))
    lines = orders.join(tables.items.select("order_id", "seller_id"), "order_id", "inner")
    per_order = (lines.where(F.col("seller_id").isNotNull())
                 .groupBy("seller_id", "order_id").agg(F.max("late").alias("late")))
    per_seller = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("late").cast("long")).alias("late_orders"))
    return per_seller.select("seller_id", "orders", "late_orders",
                             (F.col("late_orders") / F.col("orders")).cast("double").alias("late_rate"))


def revenue_by_state_and_category(tables: ShopTables, d, lookback: int = 6,
                                  status: str = "delivered") -> DataFrame:
    """Revenue, line count and distinct sellers of the look-back's sale lines by seller state and category.

    Lines are summed per seller and product before they meet the lookups, whose repeated rows
    repeat these sums as they would repeat the lines.
    """
    d = parse_date(d)
    orders = with_status(purchased_between(tables.orders, shift_months_value(d, -lookback), d), status)
    items = tables.items.select("order_id", "seller_id", "product_id", "price").where(F.col("seller_id").isNotNull())
    sums = (orders.select("order_id").join(items, "order_id").groupBy("seller_id", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    placed = (sums.join(tables.sellers.select("seller_id", "state"), "seller_id", "left")
              .join(tables.products.select("product_id", "category"), "product_id", "left"))
    return placed.groupBy("state", "category").agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("seller_id").alias("sellers"))


def seller_first_sale_cohorts(tables: ShopTables) -> DataFrame:
    """Sellers grouped by month of first delivered sale, counted as active in each later month.

    Activity is reduced to distinct (seller, month) pairs first, so the work per seller is
    bounded by the number of months, and then to one row per cohort that maps its months to
    sellers. Months without sales are filled in from that row.
    """
    lines = delivered_lines(tables).where(F.col("seller_id").isNotNull())
    active = lines.select("seller_id", F.trunc("purchased_at", "month").alias("month")).distinct()
    counts = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("seller_id")))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("sellers")))
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "sellers"))).alias("by_month"), F.max("month").alias("last"))
    # One row per cohort: as many as the data has months.
    spans = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    months = F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))
    return spans.select("cohort", "by_month", F.posexplode(months).alias("months_after", "month")).select(
        "cohort", "months_after", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)).alias("sellers"))


def window_bounds_by_day(orders: DataFrame, lookback: int = 6, activity: int = 3,
                         horizon: int = 3) -> DataFrame:
    """For each purchase day, the look-back start, activity cut and label end of its windows."""
    days = orders.select(F.to_date("purchased_at").alias("day")).where(F.col("day").isNotNull()).distinct()
    day = F.col("day")
    return days.select("day",
                       shift_months(day, -lookback).alias("lookback_start"),
                       shift_months(day, -activity).alias("active_from"),
                       shift_months(day, horizon).alias("label_end"))


def late_delivery_flags(orders: DataFrame) -> DataFrame:
    """Each order with late = 1 when delivered strictly after its promised date."""
    return orders.select("order_id", late_delivery_flag().alias("late"))
