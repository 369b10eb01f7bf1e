"""How sellers' sales come and go: spells of activity, silences, and the time to the next order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import month_index, ntz_literal, parse_date, shift_months, shift_months_value
from churnlens.operators.labels import next_sales
from churnlens.operators.reports import delivered_lines
from churnlens.operators.sales import purchased_between
from churnlens.sources.tables import ShopTables

# Registers of a sketch, as a power of two: a standard error of 0.8%.
SKETCH_SIZE = 14


def activity_spells(tables: ShopTables) -> DataFrame:
    """Each seller's longest runs of consecutive months with delivered sales, and the pause after each.

    Lines collapse to one row per seller and month before any ordering.
    """
    months = (delivered_lines(tables).where(F.col("seller_id").isNotNull())
              .groupBy("seller_id", month_index("purchased_at").alias("m")).agg(F.count_distinct("order_id").alias("orders")))
    in_order = Window.partitionBy("seller_id").orderBy("m")
    # Within a run, the month's number grows as fast as its place among the seller's months.
    spells = (months.withColumn("run", F.col("m") - F.row_number().over(in_order)).groupBy("seller_id", "run")
              .agg(F.min("m").alias("m"), F.count(F.lit(1)).cast("int").alias("months"), F.sum("orders").alias("orders")))
    return spells.select(
        "seller_id", F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("first_month"),
        "months", "orders", (F.lead("m").over(in_order) - F.col("m") - F.col("months")).alias("pause_months"))


def time_to_next_order(spark: SparkSession, tables: ShopTables, dates) -> DataFrame:
    """Share of active sellers still without an order after so many days (the Kaplan-Meier estimate).

    Sellers without a later order stay in the count up to the last purchase of all, since more
    isn't known of them. Cases collapse to counts per day before the running product.
    """
    last = tables.orders.agg(F.max(F.to_date("purchased_at"))).first()[0]
    cases = next_sales(spark, tables, dates).where(F.col("ref_date") <= F.lit(last))
    per_day = cases.groupBy(F.datediff(F.coalesce("next_sale", F.lit(last)), "ref_date").alias("day")).agg(
        F.sum("n").alias("cases"), F.sum(F.when(F.col("next_sale").isNotNull(), F.col("n")).otherwise(0)).alias("sold"))
    # From here on there is at most one row per day of the calendar.
    left = Window.orderBy(F.col("day").desc())
    at_risk = per_day.withColumn("at_risk", F.sum("cases").over(left)).where("sold > 0")
    silent = F.product(1 - F.col("sold") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.select("day", "at_risk", "sold", silent.alias("still_silent"))


def save_monthly_counts(tables: ShopTables, path: str, first=None, last=None) -> None:
    """Save a summary of each month with delivered sales: distinct orders, and sketches of sellers and products.

    With the first days of the `first` and `last` month only these months' lines are read, and
    only their summaries replaced, so a new month is added at its own cost.
    """
    if first is not None:
        end = shift_months_value(parse_date(last or first).replace(day=1), 1)
        orders = purchased_between(tables.orders, parse_date(first).replace(day=1), end)
        tables = ShopTables(orders, tables.items, tables.sellers, tables.products)
    lines = (tables.orders.where("status = 'delivered'").select("order_id", "purchased_at")
             .join(tables.items.select("order_id", "seller_id", "product_id"), "order_id"))
    (lines.groupBy(F.trunc("purchased_at", "month").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.hll_sketch_agg("seller_id", SKETCH_SIZE).alias("sellers"),
        F.hll_sketch_agg("product_id", SKETCH_SIZE).alias("products"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def counts_for_spans(spark: SparkSession, path: str) -> DataFrame:
    """Sellers, products and orders of every span of months, from the saved monthly summaries alone.

    An order has one month, so orders add up; sellers and products are estimated from merged
    sketches.
    """
    saved = spark.read.schema("orders long, sellers binary, products binary, month date").parquet(path)
    months = F.lit([r.month for r in saved.select("month").distinct().collect()]).cast("array<date>")
    spans = (saved.select("*", F.explode(F.filter(months, lambda m: m <= F.col("month"))).alias("from_month"))
             .select("*", F.explode(F.filter(months, lambda m: m >= F.col("month"))).alias("to_month")))
    return spans.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("sellers"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products"), F.sum("orders").alias("orders"))


def silences(months: DataFrame, pause: int = 3) -> DataFrame:
    """Sales after which a seller had no other for `pause` months, from one row per seller and month.

    `months` has seller_id, month, first_sale_at and last_sale_at (of delivered orders) and
    latest_order_at (of any). Only a month's last sale can start a silence, and only the next
    month's first sale can break it, so these rows decide for all sales. The latest order of
    all tells how far time has come.
    """
    now = months.agg(F.max("latest_order_at")).first()[0]
    now = F.lit(None) if now is None else ntz_literal(now)
    following = F.lead("first_sale_at").over(Window.partitionBy("seller_id").orderBy("month"))
    sale = F.col("last_sale_at")
    silent_from = shift_months(sale, pause).cast("timestamp_ntz") + (sale - F.to_date(sale).cast("timestamp_ntz"))
    return (months.where(F.col("seller_id").isNotNull() & sale.isNotNull())
            .select("seller_id", "last_sale_at", silent_from.alias("silent_from"), following.alias("following"))
            .where((F.col("silent_from") < now)
                   & (F.col("following").isNull() | (F.col("following") > F.col("silent_from"))))
            .drop("following"))
