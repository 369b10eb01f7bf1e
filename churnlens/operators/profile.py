"""What a seller's sales say beyond the ten features: late deliveries, home state, main category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.sales import purchased_between
from churnlens.operators.windows import interval_tables, window_span
from churnlens.sources.tables import ShopTables

PROFILE_NUMBERS = ["late_rate"]
PROFILE_TEXTS = ["state", "category"]


def sale_profiles(spark: SparkSession, tables: ShopTables, spans: DataFrame, dates, lookback: int = 6) -> DataFrame:
    """ref_date, seller_id, late_rate, state and category from the sales of the months before each date.

    `spans` (order_id, _spans) names the reference dates at which an order counts as sold (see
    operators.feed.status_spans). late_rate is the share of the seller's orders delivered after
    the promised date, and category the one with the most revenue; lines without a category are
    a group of their own, and ties go to the first name. Lines collapse to sums per seller,
    interval and product before they meet windows or products.
    """
    day_map, window_map = interval_tables(spark, dates, lookback)
    late = F.coalesce(F.col("delivered_at") > F.col("promised_at"), F.lit(False)).cast("int")
    orders = (purchased_between(tables.orders, *window_span(dates, lookback, None))
              .select("order_id", F.to_date("purchased_at").alias("_day"), late.alias("late"))
              .join(day_map, "_day").join(spans, "order_id")
              .select("order_id", "late", "_k", F.explode("_spans").alias("span"))
              .select("order_id", "late", "_k", "span.first", "span.end"))
    lines = orders.join(tables.items.select("order_id", "seller_id", "product_id", "price"), "order_id").where(
        "seller_id is not null")
    keys = ["seller_id", "_k", "first", "end"]

    def by_date(sums: DataFrame) -> DataFrame:
        return sums.join(window_map, "_k").where("ref_date >= first and ref_date < end")

    per_order = lines.groupBy("order_id", *keys).agg(F.max("late").alias("late"))
    rates = by_date(per_order.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late"))).groupBy(
        "ref_date", "seller_id").agg((F.sum("late") / F.sum("orders")).alias("late_rate"))
    sold = (lines.groupBy(*keys, "product_id").agg(F.sum("price").alias("sold"))
            .join(tables.products.select("product_id", "category"), "product_id", "left")
            .groupBy(*keys, "category").agg(F.sum("sold").alias("sold")))
    place = F.struct((-F.col("sold")).alias("least"), F.col("category").isNull().alias("unknown"), "category")
    categories = (by_date(sold).groupBy("ref_date", "seller_id", "category").agg(F.sum("sold").alias("sold"))
                  .groupBy("ref_date", "seller_id").agg(F.min(place).alias("main")))
    states = tables.sellers.groupBy("seller_id").agg(F.min("state").alias("state"))
    return (rates.join(categories, ["ref_date", "seller_id"]).join(states, "seller_id", "left")
            .select("ref_date", "seller_id", "late_rate", "state", F.col("main.category").alias("category")))
