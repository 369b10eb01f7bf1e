"""Checks of the raw tables for defects that change churn features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.flags import normalized_status
from churnlens.sources.tables import ShopTables


def _rows(pairs: DataFrame, names) -> DataFrame:
    """Turn one row of named counts into (check_name, defects) rows."""
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                           F.coalesce(F.col(n), F.lit(0)).cast("long").alias("defects"))
                                  for n in names]))
    return pairs.select(stacked.alias("_c")).select("_c.check_name", "_c.defects")


def data_integrity_report(tables: ShopTables) -> DataFrame:
    """One row per defect check with its count.

    Order lines are counted per order, seller and product before these counts meet the
    other tables, so no join ever sees the lines of a large seller one by one. Exact line
    copies come from one grouping over all columns.
    """
    orders, items, sellers, products = tables.orders, tables.items, tables.sellers, tables.products

    def lines_per(key):
        return items.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_lines"))

    by_order = orders.select("order_id", "status", F.lit(1).alias("_row")).join(
        lines_per("order_id"), F.col("order_id") == F.col("_key"), "full")
    order_counts = by_order.agg(
        F.count(F.when(F.col("_lines").isNull(), 1)).alias("orders_without_lines"),
        F.count(F.when(F.col("status") != normalized_status("status"), 1)).alias("nonstandard_status_orders"),
        F.sum(F.when(F.col("_row").isNull(), F.col("_lines"))).alias("orphan_lines"))
    seller_rows = sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_rows"))
    seller_counts = seller_rows.join(lines_per("seller_id"), F.col("seller_id") == F.col("_key"), "full").agg(
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_seller_keys"),
        F.sum(F.when(F.col("_rows").isNull(), F.col("_lines"))).alias("unknown_seller_lines"))
    known = products.select("product_id").distinct()
    product_counts = lines_per("product_id").join(known, F.col("product_id") == F.col("_key"), "left").agg(
        F.sum(F.when(F.col("_key").isNull(), F.col("_lines"))).alias("null_product_lines"),
        F.sum(F.when(F.col("_key").isNotNull() & F.col("product_id").isNull(), F.col("_lines")))
        .alias("unknown_product_lines"))
    copies = (items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.sum(F.col("_n") - 1).alias("repeated_line_rows")))
    parts = [
        _rows(order_counts, ["orders_without_lines", "nonstandard_status_orders", "orphan_lines"]),
        _rows(seller_counts, ["repeated_seller_keys", "unknown_seller_lines"]),
        _rows(product_counts, ["null_product_lines", "unknown_product_lines"]),
        _rows(copies, ["repeated_line_rows"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def seller_duplicate_impact(sellers: DataFrame) -> DataFrame:
    """Seller ids on more than one sellers row, with the number of rows.

    Each line of such a seller joins every copy, so the seller's summed
    features are multiplied by `copies` while distinct counts stay the same.
    """
    return (sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
