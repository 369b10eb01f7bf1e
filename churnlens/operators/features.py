"""Seller features as of reference dates, and the churn label, in one plan.

For each reference date d and seller the snapshot summarises the lines of
orders with the chosen status purchased in [d - L months, d) and keeps the
sellers whose last such sale is on or after d - A months. The label counts
the seller's distinct orders of any status purchased in [d, d + H months).

All dates share one plan, built so that the volume fanned out to the windows
is small:

1. Orders are joined to their lines once (lines repeat per lookup row through
   weights, see operators.sales).
2. Each line becomes one row carrying its sums and one naming its product.
   They collapse per (order, seller), which needs no shuffle, since the join
   already partitions the lines by order.
3. Those rows collapse to one summary per (seller, interval), where intervals
   are the pieces the window bounds cut the time line into. Orders never span
   two intervals, so distinct order counts become plain counts. Partial
   aggregation before the shuffle keeps a seller with a large share of all
   sales to one row per task.
   Distinct products, which do repeat across intervals, ride along in the
   same grouping as (seller, interval, product) rows.
4. Each window adds up the summaries of the intervals it covers and counts
   the distinct products among them (a join with the window map and one
   aggregation whose distinct count is expanded by product first).

Steps 1 to 3 (`interval_summaries`) read the tables; step 4 (`panel_of`) reads
only the summaries, so a job that builds a panel in portions can keep them.

An order counts as sold when its stored status is the chosen one or, where
`sold_spans` is given, at the reference dates which that table names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import month_index, parse_date, shift_months
from churnlens.operators.sales import order_lines, purchased_between, weighted_lines
from churnlens.operators.windows import FEATURE, LABEL, interval_tables, window_span
from churnlens.schema import PANEL_COLUMNS, SNAPSHOT_COLUMNS
from churnlens.sources.tables import ShopTables

MONTH_OF_YEAR = "month_of_year"
YEAR_MONTH = "year_month"
MONTH_RULES = (MONTH_OF_YEAR, YEAR_MONTH)


def _month_bit(ts):
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.month(ts))


def _tag(kind: int, value, when=None):
    """A (kind, value) struct in a list, which is empty where `when` does not hold."""
    tag = F.array(F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("value")))
    return tag if when is None else F.when(when, tag).otherwise(F.array().cast("array<struct<kind:int,value:bigint>>"))


def _match(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Rows with (or without) a match in all columns of `pairs`; null, the seller of orders without lines, equals null."""
    named = pairs.select([F.col(c).alias(f"_pair_{c}") for c in pairs.columns])
    return rows.join(named, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_pair_{c}")) for c in pairs.columns]), how)


def of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return _match(rows, pairs, "left_semi")


def without_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return _match(rows, pairs, "left_anti")


def interval_summaries(tables: ShopTables, day_map: DataFrame, span, status: str = "delivered",
                       with_future: bool = True, month_rule: str = MONTH_OF_YEAR,
                       sold_spans: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """Sums, products and months of the sales of each seller in each interval of `day_map`.

    `span` is the first day and the end of all windows. `sold_spans` (order_id, _spans: list of
    (first, end) reference dates) replaces the status in the orders table; its spans then
    become part of the key. `only` (seller_id, _k) limits the summaries to some sellers and intervals.
    """
    orders = purchased_between(tables.orders, *span)
    spans = []
    if sold_spans is None:
        if not with_future:
            orders = orders.where(F.col("status") == F.lit(status))
        orders = orders.select("order_id", "purchased_at", (F.col("status") == F.lit(status)).alias("_sold"))
    else:
        # One row for the order as such, and one for each span in which it counts as sold.
        spans = ["_first", "_end"]
        whole = F.array(F.struct(F.lit(None).cast("date").alias("first"), F.lit(None).cast("date").alias("end")))
        none = F.array().cast("array<struct<first:date,end:date>>")
        orders = (orders.select("order_id", "purchased_at").join(sold_spans, "order_id", "left")
                  .select("order_id", "purchased_at",
                          F.explode(F.concat(whole, F.coalesce("_spans", none))).alias("_span"))
                  .select("order_id", "purchased_at", F.col("_span.first").isNotNull().alias("_sold"),
                          F.col("_span.first").alias("_first"), F.col("_span.end").alias("_end")))
    items = tables.items.select("order_id", "seller_id", "product_id", "price", "freight")
    lines = weighted_lines(order_lines(orders, items), tables)
    lines = lines.join(day_map, F.to_date("purchased_at") == F.col("_day")).drop("_day")
    if only is not None:
        lines = of_pairs(lines, only)

    # Kind 0 carries the sums, kind 1 names a product and kind 2 a month (under the year-month rule).
    sold = F.col("_sold")
    tags = [_tag(0, F.lit(None)), _tag(1, F.col("product_id"), sold & F.col("product_id").isNotNull())]
    if month_rule == YEAR_MONTH:
        tags.append(_tag(2, month_index("purchased_at"), sold))
    tagged = lines.select("*", F.explode(F.concat(*tags)).alias("_tag")).select(
        "*", F.col("_tag.kind").alias("_kind"), F.col("_tag.value").alias("_value"))
    w = F.col("_w")
    keys = ["seller_id", "_k", *spans, "_kind", "_value"]
    per_order = tagged.groupBy("order_id", "_sold", *keys).agg(
        F.max("purchased_at").alias("_ts"),
        F.sum(F.col("price") * w).alias("_revenue"),
        F.sum(F.col("freight") * w).alias("_freight"),
        F.sum(F.when(F.col("product_id").isNotNull(), w)).alias("_items"))
    carrier = F.col("_kind") == 0
    on_sold = carrier & sold
    counted = carrier if sold_spans is None else carrier & ~sold
    return per_order.groupBy(*keys).agg(
        F.max(F.when(on_sold, F.col("_ts"))).alias("_last"),
        F.sum(F.when(on_sold, F.col("_revenue"))).alias("_revenue"),
        F.sum(F.when(on_sold, F.col("_freight"))).alias("_freight"),
        F.sum(F.when(on_sold, F.col("_items"))).alias("_items"),
        F.count(F.when(on_sold, F.lit(1))).alias("_orders"),
        F.count(F.when(counted, F.lit(1))).alias("_any_orders"),
        F.bit_or(F.when(on_sold, _month_bit(F.col("_ts")))).alias("_months"))


def seller_panel(spark: SparkSession, tables: ShopTables, dates, lookback: int = 6,
                 activity: int = 3, status: str = "delivered", horizon: int | None = 3,
                 month_rule: str = MONTH_OF_YEAR, sold_spans: DataFrame | None = None) -> DataFrame:
    """Feature snapshots for every date, with future_orders and churned when horizon is set.

    Returns ref_date, the 12 snapshot columns and, with a horizon, the label
    columns; one row per (ref_date, seller_id) including the null seller that
    orders without lines produce.
    """
    if activity < 0 or activity > lookback:
        raise ValueError("the activity window must lie inside the look-back")
    if month_rule not in MONTH_RULES:
        raise ValueError(f"month_rule must be one of {MONTH_RULES}")
    day_map, window_map = interval_tables(spark, dates, lookback, horizon)
    summaries = interval_summaries(tables, day_map, window_span(dates, lookback, horizon), status,
                                   horizon is not None, month_rule, sold_spans)
    return panel_of(summaries, window_map, lookback, activity, horizon, month_rule)


def panel_of(summaries: DataFrame, window_map: DataFrame, lookback: int = 6, activity: int = 3,
             horizon: int | None = 3, month_rule: str = MONTH_OF_YEAR) -> DataFrame:
    """The panel rows of the reference dates in `window_map`, from `interval_summaries`."""
    is_feature = F.col("_role") == F.lit(FEATURE)
    aggs = [
        F.max(F.when(is_feature, F.col("_last"))).alias("last_sale_at"),
        F.sum(F.when(is_feature, F.col("_revenue"))).alias("_revenue"),
        F.sum(F.when(is_feature, F.col("_orders"))).alias("order_count"),
        F.sum(F.when(is_feature, F.col("_items"))).alias("_items"),
        F.sum(F.when(is_feature, F.col("_freight"))).alias("_freight"),
        F.bit_or(F.when(is_feature, F.col("_months"))).alias("_months"),
        F.count_distinct(F.when(is_feature & (F.col("_kind") == 1), F.col("_value"))).alias("product_count"),
    ]
    if month_rule == YEAR_MONTH:
        aggs.append(F.count_distinct(F.when(is_feature & (F.col("_kind") == 2), F.col("_value"))).alias("_ym"))
    if horizon:
        aggs.append(F.sum(F.when(F.col("_role") == F.lit(LABEL), F.col("_any_orders"))).alias("_future"))
    covered = summaries.join(window_map, "_k")
    if "_first" in summaries.columns:
        d = F.col("ref_date")
        covered = covered.where(F.col("_first").isNull() | ((d >= F.col("_first")) & (d < F.col("_end"))))
    joined = covered.groupBy("ref_date", "seller_id").agg(*aggs)
    active_from = shift_months(F.col("ref_date"), -activity).cast("timestamp_ntz")
    joined = joined.where(F.col("last_sale_at") >= active_from)
    if month_rule == YEAR_MONTH:
        months_n = F.coalesce(F.col("_ym"), F.lit(0))
    else:
        months_n = F.coalesce(F.bit_count(F.col("_months")), F.lit(0))

    joined = joined.withColumns({
        "order_count": F.col("order_count").cast("long"),
        "_items": F.coalesce(F.col("_items"), F.lit(0)).cast("long"),
    })
    orders_n = F.col("order_count")
    products_n = F.coalesce(F.col("product_count"), F.lit(0)).cast("long")
    items_n = F.col("_items")
    revenue = F.col("_revenue").cast("double")
    freight = F.col("_freight").cast("double")
    out = joined.select(
        "ref_date",
        "seller_id",
        "last_sale_at",
        revenue.alias("revenue"),
        orders_n,
        items_n.alias("item_count"),
        products_n.alias("product_count"),
        freight.alias("freight"),
        F.try_divide(revenue, orders_n).alias("revenue_per_order"),
        F.when(orders_n > 0, F.expr("_items div order_count")).alias("items_per_order"),
        F.try_divide(freight, products_n).alias("freight_per_product"),
        F.try_divide(freight, orders_n).alias("freight_per_order"),
        (months_n.cast("double") / F.lit(float(lookback))).alias("active_month_ratio"),
        *([F.col("_future")] if horizon else []),
    )
    if not horizon:
        return out.select("ref_date", *SNAPSHOT_COLUMNS)
    future = F.when(F.col("seller_id").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("_future"), F.lit(0))).cast("long")
    return out.withColumn("future_orders", future).withColumn(
        "churned", F.when(F.col("future_orders") == 0, 1).otherwise(0).cast("int")
    ).select(*PANEL_COLUMNS)


def seller_feature_snapshot(spark: SparkSession, tables: ShopTables, d, lookback: int = 6,
                            activity: int = 3, status: str = "delivered",
                            month_rule: str = MONTH_OF_YEAR) -> DataFrame:
    """The 12-column snapshot of one reference date (no ref_date column)."""
    d = parse_date(d)
    panel = seller_panel(spark, tables, [d], lookback, activity, status, None, month_rule)
    return panel.select(*SNAPSHOT_COLUMNS)


def snapshots_for_dates(spark: SparkSession, tables: ShopTables, dates, lookback: int = 6,
                        activity: int = 3, status: str = "delivered") -> DataFrame:
    """Snapshots of many dates in one run, stamped with ref_date; repeats in `dates` are ignored."""
    return seller_panel(spark, tables, dates, lookback, activity, status, None)
