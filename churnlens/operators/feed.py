"""Order status from the feed of status changes.

The feed may deliver an event twice (same event_id, same content), late, and
out of order. Every rule here is order-independent: the winning event of an
order is the maximum of (event_at, ingested_at, event_id), and events are
counted by distinct event_id, so neither copies nor batch boundaries change a
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import distinct_dates, ntz_literal, parse_timestamp
from churnlens.functions.flags import normalized_status
from churnlens.operators.windows import clamped_day, date_steps

SECONDS_PER_DAY = 86400


def latest_event(updates: DataFrame, with_events: bool = True) -> DataFrame:
    """Latest status per order, ties broken by later ingested_at and then larger event_id."""
    winner = F.max(F.struct("event_at", "ingested_at", "event_id",
                            normalized_status("status").alias("status"))).alias("_w")
    aggs = [winner]
    if with_events:
        aggs.append(F.count_distinct("event_id").alias("events"))
    grouped = updates.groupBy("order_id").agg(*aggs)
    cols = ["order_id", F.col("_w.status").alias("status"), F.col("_w.event_at").alias("status_at")]
    if with_events:
        cols.append("events")
    return grouped.select(*cols)


def current_order_status(updates: DataFrame) -> DataFrame:
    """The latest reported status of every order in the feed, with its distinct event count."""
    return latest_event(updates, with_events=True)


def order_status_as_of(updates: DataFrame, t) -> DataFrame:
    """Status of each order as it stood at time t, from events with event_at <= t."""
    t = parse_timestamp(t)
    return latest_event(updates.where(F.col("event_at") <= ntz_literal(t)), with_events=False)


def dedup_events(updates: DataFrame) -> DataFrame:
    """One row per event_id with the status trimmed and lower-cased."""
    return updates.dropDuplicates(["event_id"]).withColumn("status", normalized_status("status"))


def status_transitions(updates: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs in each order's history."""
    events = dedup_events(updates)
    history = Window.partitionBy("order_id").orderBy("event_at", "ingested_at", "event_id")
    steps = events.select(F.lag("status").over(history).alias("from_status"),
                          F.col("status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def lag_micros(start="event_at", end="ingested_at"):
    """Microseconds from start to end; wall-clock times, so no time zone is involved."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def lag_seconds(start="event_at", end="ingested_at"):
    """Whole seconds from start to end, rounded down."""
    return F.floor(lag_micros(start, end) / F.lit(1_000_000.0)).cast("long")


def feed_arrival_lag(updates: DataFrame, late_after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Per day of event_at: distinct events, those arriving more than a day late, and the worst lag."""
    is_late = lag_micros() > F.lit(late_after_seconds * 1_000_000)
    return updates.groupBy(F.to_date("event_at").alias("day")).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(is_late, F.col("event_id"))).alias("late_events"),
        F.max(lag_seconds()).alias("max_lag_seconds"))


def feed_status_conflicts(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Orders whose latest feed status differs from their stored status (both normalised)."""
    joined = orders.select("order_id", F.col("status").alias("order_status")).join(
        current.select("order_id", F.col("status").alias("feed_status"), "status_at"), "order_id")
    return joined.where(normalized_status("order_status") != F.col("feed_status")).select(
        "order_id", "order_status", "feed_status", "status_at")


def refresh_orders(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Orders with their status replaced by the feed's latest status where the feed knows the order.

    changed is true when the feed supplied a status that differs from the
    stored one after trimming and lower-casing. Feed orders that are not in
    the orders table are not added.
    """
    joined = orders.join(current.select("order_id", F.col("status").alias("_feed")), "order_id", "left")
    changed = F.col("_feed").isNotNull() & (F.col("_feed") != normalized_status("status"))
    return joined.select(
        *[F.coalesce(F.col("_feed"), F.col("status")).alias("status") if c == "status" else F.col(c)
          for c in orders.columns],
        F.coalesce(changed, F.lit(False)).alias("changed"))


def orders_with_status_as_of(orders: DataFrame, updates: DataFrame, d, unknown: str = "unknown") -> DataFrame:
    """Orders whose status is replaced by the feed's latest status before time d.

    Only events that happened and had arrived before d count, so nothing
    learnt from d onwards leaks into a snapshot at d. An order with no such event gets `unknown`, which never
    matches a feature filter. Statuses come trimmed and lower-cased.
    """
    t = parse_timestamp(d)
    before = updates.where((F.col("event_at") < ntz_literal(t)) & (F.col("ingested_at") < ntz_literal(t)))
    as_of = latest_event(before, with_events=False).select("order_id", F.col("status").alias("_as_of"))
    joined = orders.join(as_of, "order_id", "left")
    return joined.select(*[F.coalesce(F.col("_as_of"), F.lit(unknown)).alias("status") if c == "status"
                           else F.col(c) for c in orders.columns])


def status_spans(updates: DataFrame, archive: DataFrame, dates, status: str = "delivered") -> DataFrame:
    """order_id and _spans: the reference dates [first, end) at which an order was known to have `status`.

    A change is known at the first reference date after both its event and its arrival. Of the
    changes known at a date the latest event wins (ties: later arrival, larger event_id, the
    live feed before the archive). Changes are reduced to one per order and date before they
    are put in order, so an order takes at most as many rows as there are dates.
    """
    dates = distinct_dates(dates)
    last = ntz_literal(dates[-1])
    changes = (updates.withColumn("live", F.lit(1)).unionByName(archive.withColumn("live", F.lit(0)))
               .where((F.col("event_at") < last) & (F.col("ingested_at") < last)))
    known = clamped_day(F.greatest("event_at", "ingested_at"), dates)
    steps = date_steps(updates.sparkSession, dates)
    winner = F.struct("event_at", "ingested_at", "event_id", "live", normalized_status("status").alias("status"))
    per_date = (changes.join(steps, known == F.col("_day"))
                .groupBy("order_id", F.col("_next").alias("first")).agg(F.max(winner).alias("change")))
    history = Window.partitionBy("order_id").orderBy("first")
    spans = per_date.select(
        "order_id", "first",
        F.coalesce(F.lead("first").over(history), F.date_add(F.lit(dates[-1]), 1)).alias("end"),
        F.max("change").over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("change"))
    return (spans.where(F.col("change.status") == F.lit(status))
            .groupBy("order_id").agg(F.collect_list(F.struct("first", "end")).alias("_spans")))
