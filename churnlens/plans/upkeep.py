"""Keep a saved panel up to date as order statuses change, at the cost of what changed.

Next to the panel lie the interval summaries it was added up from (see operators.features) and
the statuses applied since. When statuses change, only the summaries of the sellers and
intervals that the changed orders touch are computed again, from the lines of those intervals;
then only those sellers' panel rows are added up again. Computing a summary anew, instead of
subtracting an order from it, also gets its last sale, months and products right, and makes a
run that was stopped anywhere safe to repeat: applied statuses are recorded last.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import features, feed
from churnlens.operators.sales import purchased_between
from churnlens.operators.windows import interval_tables, window_span
from churnlens.plans import params as P
from churnlens.plans.models import materialize
from churnlens.plans.panel import panel_dates
from churnlens.schema import PANEL
from churnlens.session import new_run_dir
from churnlens.sources import storage
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import ShopTables, load_shop_tables

STATUS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType())])


class KeptPanel:
    """The saved panel of [start, end] in a store, with what it takes to update it."""

    def __init__(self, spark: SparkSession, store: str, start, end):
        self.spark = spark
        self.dates = panel_dates(start, end)
        self.path = storage.panel_table_path(store, start, end)
        self.summaries_path = f"{self.path}_summaries"
        self.applied = KeyedTable(f"{self.path}_statuses", ["order_id"], STATUS)
        self.day_map, self.window_map = interval_tables(spark, self.dates, P.LOOKBACK, P.HORIZON)
        self.span = window_span(self.dates, P.LOOKBACK, P.HORIZON)

    def summaries(self) -> DataFrame:
        return self.spark.read.parquet(self.summaries_path)

    def build(self, tables: ShopTables) -> None:
        """Save the panel and its summaries from the orders as stored, unless both are there."""
        saved = storage.read_parquet_table(self.spark, self.path, PANEL, missing_as_empty=True)
        known = storage.read_parquet_table(self.spark, self.summaries_path, T.StructType(), missing_as_empty=True)
        if not (saved.isEmpty() or known.isEmpty()):
            return
        summaries = features.interval_summaries(tables, self.day_map, self.span)
        summaries.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_k").parquet(
            self.summaries_path)
        storage.write_panel(features.panel_of(self.summaries(), self.window_map), self.path)

    def changed_orders(self, tables: ShopTables, refreshed: DataFrame) -> DataFrame:
        """order_id, purchased_at and status of orders that count as sold now but didn't in the panel, or the reverse."""
        before = (purchased_between(tables.orders, *self.span).select("order_id", "purchased_at", "status")
                  .join(self.applied.read(self.spark).withColumnRenamed("status", "applied"), "order_id", "left"))
        now = refreshed.select("order_id", F.col("status").alias("now"))
        sold = F.coalesce("applied", "status").eqNullSafe("delivered")
        return (before.join(now, "order_id").where(sold != F.col("now").eqNullSafe("delivered"))
                .select("order_id", "purchased_at", F.col("now").alias("status")))

    def apply(self, tables: ShopTables, refreshed: DataFrame) -> list:
        """Update the panel to the statuses of `refreshed`, and return the dates whose rows changed."""
        changed = materialize(self.changed_orders(tables, refreshed))
        touched = materialize(
            changed.join(tables.items.select("order_id", "seller_id"), "order_id", "left")
            .join(self.day_map, F.to_date("purchased_at") == F.col("_day")).select("seller_id", "_k").distinct())
        intervals = [row._k for row in touched.select("_k").distinct().collect()]  # at most three per date
        if not intervals:
            return []
        days = self.day_map.where(F.col("_k").isin(intervals))
        first, last = days.agg(F.min("_day"), F.date_add(F.max("_day"), 1)).first()
        again = features.interval_summaries(replace(tables, orders=refreshed), days, (first, last), only=touched)
        kept = features.without_pairs(self.summaries().where(F.col("_k").isin(intervals)), touched)
        (materialize(kept.unionByName(again)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_k").parquet(self.summaries_path))

        sellers = touched.select("seller_id").distinct()
        rows = features.panel_of(features.of_pairs(self.summaries(), sellers), self.window_map)
        saved = storage.read_panel_table(self.spark, self.path)
        dates = storage.refresh_panel_dates(
            materialize(features.without_pairs(saved, sellers).unionByName(rows)), self.path)
        self.applied.upsert(changed.select("order_id", "status"), self.applied.next_batch_id(self.spark))
        return dates


def refresh_panel_from_feed(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                            store: str | None = None) -> DataFrame:
    """Bring the saved panel up to date with the status feed: only sellers of changed orders are computed again.

    A panel of the range that isn't in the store yet is first saved from the orders as stored.
    Only dates whose rows change are rewritten; the table `refreshed_dates` of the store lists them.
    """
    store = store or new_run_dir(spark, "refresh_panel_from_feed")
    tables = load_shop_tables(spark, data_dir, with_feed=True)
    panel = KeptPanel(spark, store, start, end)
    panel.build(tables)
    dates = panel.apply(tables, feed.refresh_orders(tables.orders, feed.current_order_status(tables.updates)))
    (spark.createDataFrame([(d,) for d in dates], "ref_date date").write.mode("overwrite")
     .parquet(storage.table_path(store, "refreshed_dates")))
    return storage.read_panel_table(spark, panel.path)
