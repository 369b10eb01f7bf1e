"""Ingest jobs: raw orders and lines with declared schemas, accepted rows written as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.schema import ORDER_ITEMS, ORDERS
from churnlens.session import new_run_dir
from churnlens.sources.ingest import split_order_items, split_orders, write_split
from churnlens.sources.tables import read_table


def _dirs(store: str, name: str) -> tuple[str, str]:
    base = store.rstrip("/")
    return f"{base}/tables/{name}", f"{base}/quarantine/{name}"


def ingest_orders(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write well-formed orders as a table and the rest to quarantine; return the table."""
    store = store or new_run_dir(spark, "ingest_orders")
    accepted, rejected = split_orders(read_table(spark, data_dir, "shop_orders"))
    table, quarantine = _dirs(store, "orders")
    write_split(accepted, rejected, table, quarantine)
    return spark.read.schema(ORDERS).parquet(table)


def ingest_order_items(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write usable, de-duplicated order lines as a table and the rest to quarantine; return the table."""
    store = store or new_run_dir(spark, "ingest_order_items")
    accepted, rejected = split_order_items(read_table(spark, data_dir, "order_items"),
                                           read_table(spark, data_dir, "shop_orders"))
    table, quarantine = _dirs(store, "order_items")
    write_split(accepted, rejected, table, quarantine)
    return spark.read.schema(ORDER_ITEMS).parquet(table)
