"""Streaming jobs run to completion over a data folder: each processes the available data and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.activity import silences
from churnlens.session import new_run_dir
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import read_table
from churnlens.streaming import feed_stream as fs


def _paths(store: str, name: str) -> tuple[str, str]:
    base = store.rstrip("/")
    return f"{base}/tables/{name}", f"{base}/checkpoints/{name}"


def stream_feed_dedup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Land the feed once per event with normalised status; return the landing table."""
    store = store or new_run_dir(spark, "stream_feed_dedup")
    landing, checkpoint = _paths(store, "landed_events")
    source, pattern = fs.table_files(spark, data_dir, "order_updates")
    fs.land_feed(spark, source, landing, checkpoint, pattern=pattern)
    return fs.read_landed(spark, landing)


def stream_current_order_status(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Maintain the current-status table from the feed stream; return the table."""
    store = store or new_run_dir(spark, "stream_current_order_status")
    path, checkpoint = _paths(store, "current_order_status")
    table = KeyedTable(path, ["order_id"], fs.CURRENT_STATUS)
    source, pattern = fs.table_files(spark, data_dir, "order_updates")
    fs.stream_current_status(spark, source, table, checkpoint, pattern=pattern)
    return table.read(spark)


def stream_daily_status_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Maintain daily status-change counts from the feed stream; return the table."""
    store = store or new_run_dir(spark, "stream_daily_status_counts")
    path, checkpoint = _paths(store, "daily_status_counts")
    table = KeyedTable(path, ["day", "status"], fs.DAILY_COUNTS)
    source, pattern = fs.table_files(spark, data_dir, "order_updates")
    fs.stream_daily_counts(spark, source, table, checkpoint, pattern=pattern)
    return table.read(spark)


def stream_late_event_drop(spark: SparkSession, data_dir: str, lateness: str = "3 days",
                           store: str | None = None) -> DataFrame:
    """Daily windowed status counts from the feed stream, ignoring events later than `lateness`."""
    store = store or new_run_dir(spark, "stream_late_event_drop")
    path, checkpoint = _paths(store, "windowed_status_counts")
    table = KeyedTable(path, ["day", "status"], fs.DAILY_COUNTS)
    source, pattern = fs.table_files(spark, data_dir, "order_updates")
    fs.stream_windowed_counts(spark, source, table, checkpoint, lateness, pattern=pattern)
    return table.read(spark)


def stream_seller_last_sale(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Maintain each seller's last delivered sale from the order-line stream; return the table."""
    store = store or new_run_dir(spark, "stream_seller_last_sale")
    path, checkpoint = _paths(store, "seller_last_sale")
    table = KeyedTable(path, ["seller_id"], fs.SELLER_LAST_SALE)
    orders = read_table(spark, data_dir, "shop_orders")
    source, pattern = fs.table_files(spark, data_dir, "order_items")
    fs.stream_seller_last_sale(spark, source, orders, table, checkpoint, pattern=pattern)
    return table.read(spark)


def stream_silent_sellers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sellers who went three months without a delivered sale, from the order-line stream.

    The stream keeps a table of sales per seller and month; silences are read off it, so a line
    that arrives late withdraws the silence it breaks.
    """
    store = store or new_run_dir(spark, "stream_silent_sellers")
    path, checkpoint = _paths(store, "seller_months")
    table = KeyedTable(path, ["seller_id", "month"], fs.SELLER_MONTHS)
    source, pattern = fs.table_files(spark, data_dir, "order_items")
    fs.stream_seller_months(spark, source, read_table(spark, data_dir, "shop_orders"), table, checkpoint, pattern=pattern)
    return silences(table.read(spark))
