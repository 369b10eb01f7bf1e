"""Single-date views of the churn definition: activity, future orders and labels.

These read only orders and their lines: the seller and product lookups can
multiply sums but never change a maximum or a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import (
    date_literal, distinct_dates, ntz_literal, parse_date, shift_months, shift_months_value)
from churnlens.functions.flags import zero_fill
from churnlens.operators.sales import order_lines, purchased_between, with_status
from churnlens.operators.windows import clamped_day, date_steps, interval_tables, window_span
from churnlens.sources.tables import ShopTables


def _delivered_lines(tables: ShopTables, d, lookback: int, status: str) -> DataFrame:
    d = parse_date(d)
    orders = with_status(purchased_between(tables.orders, shift_months_value(d, -lookback), d), status)
    return order_lines(orders.select("order_id", "purchased_at"),
                       tables.items.select("order_id", "seller_id"))


def active_sellers_at(tables: ShopTables, d, lookback: int = 6, activity: int = 3,
                      status: str = "delivered") -> DataFrame:
    """Sellers (null included) whose last sale in the look-back is on or after d - activity months."""
    d = parse_date(d)
    cut = ntz_literal(shift_months_value(d, -activity))
    lines = _delivered_lines(tables, d, lookback, status)
    return (lines.groupBy("seller_id").agg(F.max("purchased_at").alias("last_sale_at"))
            .where(F.col("last_sale_at") >= cut))


def seller_active_months(tables: ShopTables, d, lookback: int = 6, activity: int = 3,
                         status: str = "delivered") -> DataFrame:
    """Active sellers with the distinct month numbers of their sales and the ratio to the look-back."""
    d = parse_date(d)
    cut = ntz_literal(shift_months_value(d, -activity))
    lines = _delivered_lines(tables, d, lookback, status)
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.month("purchased_at")))
    grouped = (lines.groupBy("seller_id")
               .agg(F.max("purchased_at").alias("_last"), F.bit_count(bits).cast("long").alias("active_months"))
               .where(F.col("_last") >= cut))
    return grouped.select(
        "seller_id", "active_months",
        (F.col("active_months").cast("double") / F.lit(float(lookback))).alias("active_month_ratio"))


def seller_recency(tables: ShopTables, d, lookback: int = 6, activity: int = 3,
                   status: str = "delivered") -> DataFrame:
    """Active sellers with whole days from their last sale's calendar date to d."""
    d = parse_date(d)
    active = active_sellers_at(tables, d, lookback, activity, status)
    return active.select(
        "seller_id", "last_sale_at",
        F.datediff(date_literal(d), F.to_date("last_sale_at")).cast("int").alias("days_since_last_sale"))


def future_order_counts(tables: ShopTables, d, horizon: int = 3) -> DataFrame:
    """Distinct orders of any status per seller (null included) purchased in [d, d + horizon months)."""
    d = parse_date(d)
    orders = purchased_between(tables.orders, d, shift_months_value(d, horizon)).select("order_id")
    lines = order_lines(orders, tables.items.select("order_id", "seller_id"))
    return lines.groupBy("seller_id").agg(F.count_distinct("order_id").alias("future_orders"))


def churn_labels_at(tables: ShopTables, d, lookback: int = 6, activity: int = 3,
                    horizon: int = 3, status: str = "delivered") -> DataFrame:
    """Active sellers labelled churned when they have no order in the horizon.

    The join on seller_id is an ordinary equality, so the null seller never
    matches and always gets 0 future orders.
    """
    active = active_sellers_at(tables, d, lookback, activity, status).select("seller_id")
    future = future_order_counts(tables, d, horizon)
    joined = active.join(future, "seller_id", "left")
    return joined.select(
        "seller_id",
        zero_fill("future_orders").alias("future_orders"),
        F.when(zero_fill("future_orders") == 0, 1).otherwise(0).cast("int").alias("churned"))


def next_sales(spark: SparkSession, tables: ShopTables, dates, activity: int = 3,
               status: str = "delivered") -> DataFrame:
    """ref_date, next_sale and n: the sellers active at each date, counted by the day of their next order.

    next_sale is the first day on or after the date with an order of any status, or null. Sales
    are reduced to days per seller first.
    """
    dates = distinct_dates(dates)
    day_map, window_map = interval_tables(spark, dates, activity)
    orders = tables.orders.where(F.col("purchased_at") >= ntz_literal(window_span(dates, activity, None)[0]))
    orders = orders.select("order_id", F.to_date("purchased_at").alias("day"),
                           (F.col("status") == F.lit(status)).alias("sold"))
    items = tables.items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull())
    days = orders.join(items, "order_id").groupBy("seller_id", "day").agg(F.max("sold").alias("sold"))
    active = (days.where("sold").join(day_map, F.col("day") == F.col("_day")).join(window_map, "_k")
              .select("seller_id", "ref_date", F.lit(True).alias("active"), F.lit(None).cast("date").alias("day")))
    sales = (days.where(F.col("day") >= F.lit(dates[0]))
             .join(date_steps(spark, dates), clamped_day("day", dates) == F.col("_day"))
             .select("seller_id", F.col("_reached").alias("ref_date"), F.lit(False).alias("active"), "day"))
    per_date = active.unionByName(sales).groupBy("seller_id", "ref_date").agg(
        F.max("active").alias("active"), F.min("day").alias("day"))
    onwards = (Window.partitionBy("seller_id").orderBy(F.col("ref_date").desc())
               .rowsBetween(Window.unboundedPreceding, 0))
    return (per_date.select("ref_date", "active", F.min("day").over(onwards).alias("next_sale")).where("active")
            .groupBy("ref_date", "next_sale").agg(F.count(F.lit(1)).alias("n")))


def silent_seller_returns(spark: SparkSession, tables: ShopTables, dates, longest: int = 12, activity: int = 3,
                          status: str = "delivered") -> DataFrame:
    """Per date and months of silence after it: active sellers, silent ones, and silent ones that sold again.

    A seller is silent until its first sale on or after the date, so that one day answers every
    length of silence. Silences that would end after the last purchase of all are left out.
    """
    if longest < 1:
        raise ValueError("the longest silence must be at least one month")
    last = tables.orders.agg(F.max(F.to_date("purchased_at"))).first()[0]
    sellers = next_sales(spark, tables, dates, activity, status)
    checks = sellers.select("*", F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("months"))
    end = shift_months("ref_date", F.col("months"))
    later = F.col("next_sale") >= end

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return (checks.where(end <= F.lit(last)).groupBy("ref_date", "months")
            .agg(F.sum("n").alias("active"), total(F.col("next_sale").isNull() | later).alias("silent"),
                 total(later).alias("returned")))
