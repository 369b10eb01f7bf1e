"""Orders and their lines stored by order, so that joining them moves no rows.

Both tables are hashed by order_id into the same number of buckets and sorted within each, as
catalog tables. Spark then joins bucket with bucket: a plan over them has no exchange below the
join, however often it runs. Lines are by far the largest table, so storing them this way once
saves a shuffle of them in every later panel.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.storage import table_path
from churnlens.sources.tables import ShopTables

BUCKETS = 64


def _save(rows: DataFrame, name: str, store: str, buckets: int) -> None:
    # One task per bucket writes one file, which keeps the bucket sorted.
    (rows.repartition(buckets, "order_id").write.mode("overwrite").bucketBy(buckets, "order_id").sortBy("order_id")
     .option("path", table_path(store, name)).saveAsTable(name))


def save_by_order(tables: ShopTables, store: str, buckets: int = BUCKETS, prefix: str = "by_order_") -> None:
    """Save orders and lines below `store` as the tables `<prefix>orders` and `<prefix>items`, replacing earlier ones.

    Choose `buckets` so that a bucket of lines fits in a task, about 200 MB.
    """
    _save(tables.orders, f"{prefix}orders", store, buckets)
    _save(tables.items, f"{prefix}items", store, buckets)


def load_by_order(spark: SparkSession, tables: ShopTables, prefix: str = "by_order_") -> ShopTables:
    """`tables` with orders and lines read from their stored copies by order."""
    return replace(tables, orders=spark.table(f"{prefix}orders"), items=spark.table(f"{prefix}items"))
