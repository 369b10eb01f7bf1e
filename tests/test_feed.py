import os
import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from churnlens.operators import feed
from churnlens.schema import ORDER_UPDATES, ORDERS
from churnlens.sources.keyed import KeyedTable
from churnlens.streaming import feed_stream as fs


def t(text):
    return datetime.fromisoformat(text)


# Made-up status feed: a redelivered copy (event 3), an out-of-order arrival
# (event 5 arrives before event 4), a tie on event_at broken by ingested_at
# (events 6 and 7), a tie on both broken by event_id (8 and 9), and odd spelling.
EVENTS = [
    (1, 100, "approved", t("2023-05-01 10:00:00"), t("2023-05-01 10:01:00"), "payments"),
    (2, 100, "shipped", t("2023-05-02 10:00:00"), t("2023-05-02 10:00:30"), "carrier"),
    (3, 100, " Delivered", t("2023-05-05 10:00:00"), t("2023-05-05 10:02:00"), "carrier"),
    (3, 100, " Delivered", t("2023-05-05 10:00:00"), t("2023-05-05 10:02:00"), "carrier"),
    (5, 200, "shipped", t("2023-05-03 09:00:00"), t("2023-05-03 09:00:01"), "carrier"),
    (4, 200, "approved", t("2023-05-01 09:00:00"), t("2023-05-04 09:00:00.500"), "payments"),
    (6, 300, "shipped", t("2023-05-03 12:00:00"), t("2023-05-03 12:00:01"), "carrier"),
    (7, 300, "canceled", t("2023-05-03 12:00:00"), t("2023-05-03 13:00:00"), "backoffice"),
    (8, 400, "invoiced", t("2023-05-03 12:00:00"), t("2023-05-03 12:00:01"), "billing"),
    (9, 400, "PROCESSING", t("2023-05-03 12:00:00"), t("2023-05-03 12:00:01"), "billing"),
]


def feed_frame(spark, rows=EVENTS):
    return spark.createDataFrame(rows, ORDER_UPDATES)


def as_dict(rows, key="order_id"):
    return {getattr(r, key): tuple(r) for r in rows}


def test_current_status_rules(spark):
    cur = {r.order_id: (r.status, r.events) for r in feed.current_order_status(feed_frame(spark)).collect()}
    assert cur == {100: ("delivered", 3), 200: ("shipped", 2), 300: ("canceled", 2), 400: ("processing", 2)}


def test_current_status_ignores_row_order_and_copies(spark):
    a = feed.current_order_status(feed_frame(spark)).collect()
    b = feed.current_order_status(feed_frame(spark, list(reversed(EVENTS)) + EVENTS[:3]).repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_status_as_of(spark):
    rows = feed.order_status_as_of(feed_frame(spark), "2023-05-02 12:00:00").collect()
    assert {r.order_id: r.status for r in rows} == {100: "shipped", 200: "approved"}


def test_transitions_follow_event_time(spark):
    rows = feed.status_transitions(feed_frame(spark)).collect()
    got = {(r.from_status, r.to_status): r.transitions for r in rows}
    assert got[(None, "approved")] == 2
    assert got[("approved", "shipped")] == 2
    assert got[("shipped", "delivered")] == 1
    assert got[("shipped", "canceled")] == 1
    assert got[("invoiced", "processing")] == 1
    assert sum(got.values()) == 9


def test_arrival_lag(spark):
    rows = {r.day.isoformat(): r for r in feed.feed_arrival_lag(feed_frame(spark)).collect()}
    may1 = rows["2023-05-01"]
    assert (may1.events, may1.late_events, may1.max_lag_seconds) == (2, 1, 3 * 86400)
    may5 = rows["2023-05-05"]
    assert (may5.events, may5.late_events, may5.max_lag_seconds) == (1, 0, 120)


def test_refresh_and_conflicts(spark):
    orders = spark.createDataFrame([
        (100, 1, "delivered", t("2023-04-30 00:00:00"), None, None, None, None),
        (200, 1, "Delivered ", t("2023-04-30 00:00:00"), None, None, None, None),
        (999, 1, "created", t("2023-04-30 00:00:00"), None, None, None, None),
    ], ORDERS)
    cur = feed.current_order_status(feed_frame(spark))
    refreshed = {r.order_id: (r.status, r.changed) for r in feed.refresh_orders(orders, cur).collect()}
    assert refreshed == {100: ("delivered", False), 200: ("shipped", True), 999: ("created", False)}
    conflicts = feed.feed_status_conflicts(orders, cur).collect()
    assert [(r.order_id, r.order_status, r.feed_status) for r in conflicts] == [(200, "Delivered ", "shipped")]


def write_files(spark, folder, chunks):
    """Add one Parquet file per chunk to folder, named so that listing order is arrival order."""
    start = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    for i, chunk in enumerate(chunks, start):
        staging = tempfile.mkdtemp(prefix="feed-chunk-")
        spark.createDataFrame(chunk, ORDER_UPDATES).coalesce(1).write.mode("overwrite").parquet(staging)
        src = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(staging, src), os.path.join(folder, f"feed-{i:03d}.parquet"))


def test_streams_restart_without_loss_or_double_count(spark, store):
    source = os.path.join(store, "feed")
    os.makedirs(source)
    chunks = [EVENTS[i:i + 2] for i in range(0, len(EVENTS), 2)]
    write_files(spark, source, chunks[:3])
    status = KeyedTable(store + "/current", ["order_id"], fs.CURRENT_STATUS)
    daily = KeyedTable(store + "/daily", ["day", "status"], fs.DAILY_COUNTS)
    for _ in range(2):
        fs.stream_current_status(spark, source, status, store + "/cp/current", max_files_per_trigger=1)
        fs.stream_daily_counts(spark, source, daily, store + "/cp/daily", max_files_per_trigger=1)
        fs.land_feed(spark, source, store + "/landed", store + "/cp/landed", max_files_per_trigger=1)
        # A restart on the same checkpoints after more of the feed has arrived,
        # including another redelivered copy.
        write_files(spark, source, [] if _ else [chunks[3], chunks[4] + EVENTS[2:3]])
    batch = feed.current_order_status(feed_frame(spark))
    assert sorted(map(tuple, status.read(spark).collect())) == sorted(map(tuple, batch.collect()))
    events = feed.dedup_events(feed_frame(spark))
    expected = events.groupBy(F.to_date("event_at").alias("day"), "status").count().collect()
    assert sorted(map(tuple, daily.read(spark).collect())) == sorted(map(tuple, expected))
    landed = fs.read_landed(spark, store + "/landed")
    assert landed.count() == 9 and landed.select("event_id").distinct().count() == 9


def test_stream_sink_compaction_keeps_results(spark, store):
    source = os.path.join(store, "feed")
    os.makedirs(source)
    write_files(spark, source, [EVENTS[i:i + 2] for i in range(0, len(EVENTS), 2)])
    status = KeyedTable(store + "/current", ["order_id"], fs.CURRENT_STATUS)
    sink = fs._upsert_sink(status, 2)
    stream = fs.deduplicated_events(fs.read_stream(spark, source, ORDER_UPDATES, 1))
    current = stream.groupBy("order_id").agg(
        F.max(F.struct("event_at", "ingested_at", "event_id", "status")).alias("_w"),
        F.count(F.lit(1)).alias("events")).select(
        "order_id", F.col("_w.status").alias("status"), F.col("_w.event_at").alias("status_at"), "events")
    (current.writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", store + "/cp").trigger(availableNow=True).start().awaitTermination())
    assert status.base_batch(spark) > 0
    batch = feed.current_order_status(feed_frame(spark))
    assert sorted(map(tuple, status.read(spark).collect())) == sorted(map(tuple, batch.collect()))


def test_windowed_stream_drops_only_late_events(spark, store):
    source = os.path.join(store, "feed")
    os.makedirs(source)
    late = (10, 500, "approved", t("2023-04-01 08:00:00"), t("2023-05-06 08:00:00"), "payments")
    write_files(spark, source, [EVENTS[:6], EVENTS[6:], [late]])
    table = KeyedTable(store + "/windows", ["day", "status"], fs.DAILY_COUNTS)
    fs.stream_windowed_counts(spark, source, table, store + "/cp", lateness="1 day", max_files_per_trigger=1)
    rows = {(r.day.isoformat(), r.status): r.changes for r in table.read(spark).collect()}
    assert ("2023-04-01", "approved") not in rows
    assert rows[("2023-05-05", "delivered")] == 1


def test_status_as_of_removes_look_ahead(spark):
    from decimal import Decimal
    from churnlens.operators import features
    from churnlens.schema import ORDER_ITEMS, PRODUCTS, SELLERS
    from churnlens.sources.tables import ShopTables
    # Made-up orders, all stored as delivered today: 1 was delivered before d, 2 only
    # after d, 3 was delivered before d and canceled after d, 4 has no event before d.
    orders = spark.createDataFrame([
        (o, 1, "delivered", t("2023-09-10 10:00:00"), None, None, None, None) for o in (1, 2, 3, 4)
    ], ORDERS)
    updates = spark.createDataFrame([
        (1, 1, "delivered", t("2023-09-20 10:00:00"), t("2023-09-20 10:01:00"), "carrier"),
        (2, 2, "shipped", t("2023-09-20 10:00:00"), t("2023-09-20 10:01:00"), "carrier"),
        (3, 2, "delivered", t("2023-10-02 10:00:00"), t("2023-10-02 10:01:00"), "carrier"),
        (4, 3, "Delivered ", t("2023-09-25 10:00:00"), t("2023-09-25 10:01:00"), "carrier"),
        (5, 3, "canceled", t("2023-10-05 10:00:00"), t("2023-10-05 10:01:00"), "backoffice"),
        (6, 4, "delivered", t("2023-10-01 00:00:00"), t("2023-10-01 00:00:01"), "carrier"),
        (7, 2, "delivered", t("2023-09-28 10:00:00"), t("2023-10-03 10:00:00"), "carrier"),  # reported late
    ], ORDER_UPDATES)
    items = spark.createDataFrame([(o, 1, 7, 70, Decimal("10.00"), Decimal("1.00"), t("2023-09-11 00:00:00"))
                                   for o in (1, 2, 3, 4)], ORDER_ITEMS)
    sellers = spark.createDataFrame([(7, "01000", "city", "SP", t("2020-01-01 00:00:00"))], SELLERS)
    products = spark.createDataFrame([(70, "toys", "title", 1, 1, 1, 1, 1)], PRODUCTS)
    as_of = feed.orders_with_status_as_of(orders, updates, "2023-10-01")
    assert {r.order_id: r.status for r in as_of.collect()} == {
        1: "delivered", 2: "shipped", 3: "delivered", 4: "unknown"}
    tables = ShopTables(as_of, items, sellers, products)
    row = features.seller_feature_snapshot(spark, tables, "2023-10-01").collect()[0]
    assert (row.seller_id, row.order_count, row.revenue) == (7, 2, 20.0)


def test_seller_last_sale_stream_restarts(spark, store):
    from decimal import Decimal
    from churnlens.schema import ORDER_ITEMS
    orders = spark.createDataFrame([
        (1, 1, "delivered", t("2023-05-01 10:00:00"), None, None, None, None),
        (2, 1, "delivered", t("2023-06-01 10:00:00"), None, None, None, None),
        (3, 1, "canceled", t("2023-07-01 10:00:00"), None, None, None, None),
        (4, 1, "delivered", t("2023-04-01 10:00:00"), None, None, None, None),
    ], ORDERS)
    when = t("2023-05-02 00:00:00")

    def line(o, n, seller):
        return (o, n, seller, 70, Decimal("1.00"), Decimal("0.10"), when)
    # Made-up order lines arriving in three files; the second file repeats a line (a reload copy).
    chunks = [[line(1, 1, 7), line(2, 1, 8)], [line(2, 1, 8), line(2, 2, 7)], [line(3, 1, 7), line(4, 1, 8)]]
    source = os.path.join(store, "lines")
    os.makedirs(source)

    def add(chunk, i):
        staging = tempfile.mkdtemp(prefix="lines-chunk-")
        spark.createDataFrame(chunk, ORDER_ITEMS).coalesce(1).write.mode("overwrite").parquet(staging)
        src = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(staging, src), os.path.join(source, f"lines-{i:03d}.parquet"))

    table = KeyedTable(store + "/last_sale", ["seller_id"], fs.SELLER_LAST_SALE)
    add(chunks[0], 0)
    add(chunks[1], 1)
    fs.stream_seller_last_sale(spark, source, orders, table, store + "/cp", max_files_per_trigger=1)
    add(chunks[2], 2)
    fs.stream_seller_last_sale(spark, source, orders, table, store + "/cp", max_files_per_trigger=1)
    got = {r.seller_id: (r.last_sale_at, r.orders) for r in table.read(spark).collect()}
    assert got == {7: (t("2023-06-01 10:00:00"), 2), 8: (t("2023-06-01 10:00:00"), 2)}


def test_status_spans_follow_what_was_known_at_each_date(spark):
    dates = ["2023-06-01", "2023-07-01", "2023-08-01"]
    june, july = datetime(2023, 6, 1).date(), datetime(2023, 7, 1).date()
    # Made-up changes: order 1 is delivered in May but reported in June, and returned in July;
    # order 2 is delivered at midnight of June 1, which that date doesn't know yet; for order 3
    # feed and archive disagree on the same event, and the feed counts.
    live = [(1, 1, "Delivered ", t("2023-05-20 00:00:00"), t("2023-06-10 00:00:00"), "carrier"),
            (2, 1, "returned", t("2023-07-05 00:00:00"), t("2023-07-05 01:00:00"), "carrier"),
            (3, 2, "delivered", t("2023-06-01 00:00:00"), t("2023-06-01 00:00:00"), "carrier"),
            (4, 3, "delivered", t("2023-05-01 00:00:00"), t("2023-05-01 00:00:00"), "carrier")]
    archive = [(4, 3, "shipped", t("2023-05-01 00:00:00"), t("2023-05-01 00:00:00"), "carrier")]
    spans = feed.status_spans(feed_frame(spark, live + live), feed_frame(spark, archive), dates)
    known = {(r.order_id, d) for r in spans.collect() for s in r._spans
             for d in (june, july, datetime(2023, 8, 1).date()) if s.first <= d < s.end}
    assert known == {(1, july), (2, july), (2, datetime(2023, 8, 1).date()),
                     (3, june), (3, july), (3, datetime(2023, 8, 1).date())}
