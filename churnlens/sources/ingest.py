"""Ingest raw orders and order lines: declared schema, reload copies removed, bad rows quarantined.

Rows are judged once and kept in the shared folder, from where accepted and
rejected rows are taken, so every input row lands in exactly one of the two.
Rejected rows carry the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import ORDER_ITEMS, ORDERS
from churnlens.session import ensure_checkpoint_dir


def split_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) orders.

    Accepted: order_id and purchased_at present and the order_id on no other
    row. All rows sharing an order_id are quarantined. Status text is kept as
    read, because the churn filter matches it exactly. Rows with a null
    order_id are decided without a join, so they never pile up on one key.
    """
    cols = ORDERS.fieldNames()
    raw = raw.select(*cols)
    null_key = raw.where(F.col("order_id").isNull()).withColumn("reason", F.lit("null order_id"))
    keyed = raw.where(F.col("order_id").isNotNull())
    counts = keyed.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    checked = keyed.join(counts, "order_id").withColumn(
        "reason",
        F.when(F.col("_rows") > 1, F.lit("repeated order_id"))
        .when(F.col("purchased_at").isNull(), F.lit("null purchased_at")))
    ensure_checkpoint_dir(raw.sparkSession)
    checked = checked.select(*cols, "reason").unionByName(null_key).checkpoint()
    accepted = checked.where(F.col("reason").isNull()).select(*cols)
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected


def split_order_items(raw: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) order lines.

    Exact copies collapse to one row. Lines of an order missing from the
    orders table, or without a price, are quarantined; a null product or
    freight is kept.
    """
    cols = ORDER_ITEMS.fieldNames()
    lines = raw.select(*cols).distinct()
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    checked = lines.join(known, "order_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown order"))
        .when(F.col("price").isNull(), F.lit("null price")))
    ensure_checkpoint_dir(raw.sparkSession)
    checked = checked.select(*cols, "reason").checkpoint()
    accepted = checked.where(F.col("reason").isNull()).select(*cols)
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected


def write_split(accepted: DataFrame, rejected: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Write accepted rows as a table and rejected rows to the quarantine, replacing both."""
    accepted.write.mode("overwrite").parquet(table_dir)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
