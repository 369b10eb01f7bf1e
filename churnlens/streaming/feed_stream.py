"""Streaming jobs over the order-status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.flags import normalized_status
from churnlens.session import apply_runtime_conf
from churnlens.schema import ORDER_UPDATES, ORDER_ITEMS
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import table_path

DAILY_COUNTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("changes", T.LongType()),
])

CURRENT_STATUS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_at", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
])

LANDED_EVENTS = ORDER_UPDATES


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """A file stream of the Parquet files in folder `source`, oldest first.

    `pattern` keeps only file names matching a glob, for a folder that holds
    several tables side by side.
    """
    apply_runtime_conf(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file pattern) to stream table `name` from: its own folder, or its single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, path.getName()


def _run(writer, once: bool = True):
    """Start a stream; with once, process everything available now and wait for it to finish."""
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def deduplicated_events(events: DataFrame) -> DataFrame:
    """Drop redelivered copies (same event_id) and normalise the status text.

    Exact de-duplication keeps every event_id seen in the state store, which
    is spread over the shuffle partitions; use the RocksDB state store for
    large feeds.
    """
    return events.dropDuplicates(["event_id"]).withColumn("status", normalized_status("status"))


def land_feed(spark: SparkSession, source: str, landing: str, checkpoint: str,
              max_files_per_trigger: int | None = None, once: bool = True,
                   pattern: str | None = None):
    """Append each distinct event once to the landing table (exactly-once file sink)."""
    events = deduplicated_events(read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger, pattern))
    writer = (events.select(*LANDED_EVENTS.fieldNames()).writeStream.format("parquet")
              .option("path", landing).option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, once)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(LANDED_EVENTS).parquet(landing)


# Keyed-table batches compacted into one every this many micro-batches.
COMPACT_EVERY = 100


def _upsert_sink(table: KeyedTable, compact_every: int = COMPACT_EVERY):
    """foreachBatch sink: micro-batch b upserts keyed batch 2b; every compact_every
    batches the table is compacted into batch 2b + 1, so replays stay idempotent."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, 2 * batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, 2 * batch_id + 1)
    return write


def stream_current_status(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                          max_files_per_trigger: int | None = None, once: bool = True,
                   pattern: str | None = None):
    """Keep the current-status table up to date from the feed stream.

    State holds, per order, the winning (event_at, ingested_at, event_id,
    status) and the count of distinct events; every micro-batch upserts the
    orders it changed.
    """
    events = deduplicated_events(read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger, pattern))
    current = events.groupBy("order_id").agg(
        F.max(F.struct("event_at", "ingested_at", "event_id", "status")).alias("_w"),
        F.count(F.lit(1)).alias("events"))
    rows = current.select("order_id", F.col("_w.status").alias("status"),
                          F.col("_w.event_at").alias("status_at"), "events")
    writer = (rows.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def stream_daily_counts(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                        max_files_per_trigger: int | None = None, once: bool = True,
                   pattern: str | None = None):
    """Daily counts of status changes by status; a late event updates its past day."""
    events = deduplicated_events(read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger, pattern))
    counts = events.groupBy(F.to_date("event_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("changes"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def stream_windowed_counts(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                           lateness: str = "3 days", window: str = "1 day",
                           max_files_per_trigger: int | None = None, once: bool = True,
                   pattern: str | None = None):
    """Status counts per event-time window; events that arrive over `lateness` after they happened are dropped.

    An event's own arrival time decides, so the result doesn't depend on how
    files fall into micro-batches. The watermark then bounds both the
    de-duplication state and the window state: this job runs forever in fixed
    memory at the price of ignoring stragglers.
    """
    events = read_stream(spark, source, ORDER_UPDATES, max_files_per_trigger, pattern)
    events = events.where(F.col("ingested_at") <= F.col("event_at") + F.expr(f"INTERVAL {lateness}"))
    # Watermarks need a zoned timestamp; the session runs in UTC, so the cast keeps the clock time.
    events = events.withColumn("_event_ts", F.col("event_at").cast("timestamp")).withWatermark("_event_ts", lateness)
    events = events.dropDuplicatesWithinWatermark(["event_id"]).withColumn("status", normalized_status("status"))
    counts = events.groupBy(F.window("_event_ts", window), "status").agg(F.count(F.lit(1)).alias("changes"))
    rows = counts.select(F.to_date(F.col("window.start")).alias("day"), "status", "changes")
    writer = (rows.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


SELLER_LAST_SALE = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("last_sale_at", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()),
])


def stream_seller_last_sale(spark: SparkSession, source: str, orders: DataFrame, table: KeyedTable,
                            checkpoint: str, status: str = "delivered",
                            max_files_per_trigger: int | None = None, once: bool = True,
                   pattern: str | None = None):
    """Each seller's last delivered sale time and distinct delivered orders, as lines arrive.

    Lines are looked up in the static orders table; (seller, order) pairs are
    de-duplicated in state, so repeated lines change nothing.
    """
    lines = read_stream(spark, source, ORDER_ITEMS, max_files_per_trigger, pattern)
    delivered = orders.where(F.col("status") == F.lit(status)).select("order_id", "purchased_at")
    sales = (lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id")
             .join(delivered, "order_id").dropDuplicates(["seller_id", "order_id"]))
    per_seller = sales.groupBy("seller_id").agg(F.max("purchased_at").alias("last_sale_at"),
                                                F.count(F.lit(1)).alias("orders"))
    writer = (per_seller.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


SELLER_MONTHS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("first_sale_at", T.TimestampNTZType()),
    T.StructField("last_sale_at", T.TimestampNTZType()),
    T.StructField("latest_order_at", T.TimestampNTZType()),
])


def stream_seller_months(spark: SparkSession, source: str, orders: DataFrame, table: KeyedTable,
                         checkpoint: str, status: str = "delivered",
                         max_files_per_trigger: int | None = None, once: bool = True,
                         pattern: str | None = None):
    """First and last sale of each seller and month, and its latest order of any status, as lines arrive.

    These are minima and maxima, so repeated lines and their order of arrival change nothing,
    and however late a line is, it corrects its month. State is one row per seller and month.
    """
    lines = read_stream(spark, source, ORDER_ITEMS, max_files_per_trigger, pattern).select("order_id", "seller_id")
    known = lines.join(orders.select("order_id", "purchased_at", "status"), "order_id")
    sale = F.when(F.col("status") == F.lit(status), F.col("purchased_at"))
    months = known.groupBy("seller_id", F.trunc("purchased_at", "month").alias("month")).agg(
        F.min(sale).alias("first_sale_at"), F.max(sale).alias("last_sale_at"),
        F.max("purchased_at").alias("latest_order_at"))
    writer = (months.writeStream.outputMode("update").foreachBatch(_upsert_sink(table))
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)
