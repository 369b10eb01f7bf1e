"""Order-status feed jobs: current status, status as of a time, reconciliation and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.flags import normalized_status
from churnlens.operators import feed
from churnlens.plans import params as P
from churnlens.schema import ORDERS
from churnlens.session import ensure_checkpoint_dir, new_run_dir
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import read_table

CURRENT_STATUS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_at", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
])


def current_status_table(store: str) -> KeyedTable:
    return KeyedTable(f"{store.rstrip('/')}/tables/current_order_status", ["order_id"], CURRENT_STATUS)


def current_order_status(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the feed's latest status per order into the current-status table and read it back."""
    store = store or new_run_dir(spark, "current_order_status")
    table = current_status_table(store)
    current = feed.current_order_status(read_table(spark, data_dir, "order_updates"))
    table.upsert(current, table.next_batch_id(spark))
    return table.read(spark)


def order_status_as_of(spark: SparkSession, data_dir: str, t=P.STATUS_AS_OF) -> DataFrame:
    """Each order's status as it stood at time t, from the feed."""
    return feed.order_status_as_of(read_table(spark, data_dir, "order_updates"), t)


def refreshed_orders_table(store: str) -> KeyedTable:
    return KeyedTable(f"{store.rstrip('/')}/tables/orders_refreshed", ["order_id"], ORDERS)


def refresh_orders_from_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the feed into the refreshed orders table, and return each order's status and whether the feed changed it.

    The table has all orders with their columns; only those that differ from their row there
    are written, so a rerun with the same feed writes nothing. The raw orders stay as they are.
    """
    store = store or new_run_dir(spark, "refresh_orders_from_feed")
    table = refreshed_orders_table(store)
    orders = read_table(spark, data_dir, "shop_orders")
    refreshed = feed.refresh_orders(orders, feed.current_order_status(read_table(spark, data_dir, "order_updates")))
    saved = table.read(spark).select("order_id", F.struct(*table.values).alias("saved"))
    ensure_checkpoint_dir(spark)
    news = (refreshed.join(saved, "order_id", "left").where(~F.struct(*table.values).eqNullSafe(F.col("saved")))
            .select(*ORDERS.fieldNames()).checkpoint())
    if not news.isEmpty():
        table.upsert(news, table.next_batch_id(spark))
    raw = orders.select("order_id", F.col("status").alias("raw"))
    changed = (F.col("status") != F.col("raw")) & (F.col("status") != normalized_status("raw"))
    return table.read(spark).join(raw, "order_id").select(
        "order_id", "status", F.coalesce(changed, F.lit(False)).alias("changed"))


def feed_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose latest feed status disagrees with the stored status."""
    orders = read_table(spark, data_dir, "shop_orders")
    current = feed.current_order_status(read_table(spark, data_dir, "order_updates"))
    return feed.feed_status_conflicts(orders, current)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status pairs in each order's feed history."""
    return feed.status_transitions(read_table(spark, data_dir, "order_updates"))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: events, events arriving over a day late, and the worst lag in seconds."""
    return feed.feed_arrival_lag(read_table(spark, data_dir, "order_updates"))
