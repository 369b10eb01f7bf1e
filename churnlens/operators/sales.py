"""Sale lines: orders in a window joined to their lines and the seller and product lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import ntz_literal, parse_date, shift_months_value
from churnlens.functions.flags import late_delivery_flag
from churnlens.sources.tables import ShopTables

SALE_LINE_COLUMNS = ["order_id", "purchased_at", "late", "seller_id", "product_id",
                     "price", "freight", "state", "category"]


def purchased_between(orders: DataFrame, lo, hi) -> DataFrame:
    """Orders purchased in [lo, hi); literal bounds reach the Parquet scan."""
    ts = F.col("purchased_at")
    return orders.where((ts >= ntz_literal(lo)) & (ts < ntz_literal(hi)))


def with_status(orders: DataFrame, status: str | None) -> DataFrame:
    """Exact, case-sensitive status match; None keeps every status."""
    if status is None:
        return orders
    return orders.where(F.col("status") == F.lit(status))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to all their lines; an order without lines keeps one row of nulls."""
    return orders.join(items, "order_id", "left")


def sale_lines(tables: ShopTables, d, lookback: int = 6, status: str = "delivered") -> DataFrame:
    """Lines of orders with the given status purchased in [d - lookback months, d).

    Every line repeats once per sellers row of its seller and once per products
    row of its product (at least once), exactly as the lookups join; the late
    flag, seller state and product category ride along for reports.
    """
    d = parse_date(d)
    lo = shift_months_value(d, -lookback)
    orders = with_status(purchased_between(tables.orders, lo, d), status).select(
        "order_id", "purchased_at", late_delivery_flag().alias("late"))
    items = tables.items.select("order_id", "seller_id", "product_id", "price", "freight")
    lines = order_lines(orders, items)
    lines = lines.join(tables.sellers.select("seller_id", "state"), "seller_id", "left")
    lines = lines.join(tables.products.select("product_id", "category"), "product_id", "left")
    return lines.select(*SALE_LINE_COLUMNS)


def repeated_keys(tables: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Seller and product ids on more than one lookup row, with their row counts.

    A line joined to the lookups repeats once per matching row, so a sum over
    the joined lines equals a sum weighted by these counts, and keys with one
    row (or none) leave a line as it is. Only repeated keys therefore need to
    meet the lines: reload copies are rare and product ids are unique, so the
    two tables stay small. They are joined without a hint; adaptive execution
    measures them at run time and broadcasts them when small, and falls back to
    a sort-merge join (with skew splitting) when they are not.
    """
    def repeated(df, key, name):
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
                .where(F.col(name) > 1))
    return (repeated(tables.sellers, "seller_id", "_seller_copies"),
            repeated(tables.products, "product_id", "_product_copies"))


def weighted_lines(lines: DataFrame, tables: ShopTables) -> DataFrame:
    """Add _w, the number of times each line repeats through the two lookups."""
    sellers, products = repeated_keys(tables)
    out = lines.join(sellers, "seller_id", "left").join(products, "product_id", "left")
    weight = F.coalesce(F.col("_seller_copies"), F.lit(1)) * F.coalesce(F.col("_product_copies"), F.lit(1))
    return out.withColumn("_w", weight).drop("_seller_copies", "_product_copies")
