"""A kept panel follows the status feed at the cost of what changed; orders stored by key join in place."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features, feed
from churnlens.operators.sales import order_lines
from churnlens.plans import upkeep
from churnlens.plans.panel import panel_dates
from churnlens.schema import PANEL_COLUMNS
from churnlens.sources import bucketed, storage
from churnlens.sources.tables import ShopTables, load_shop_tables
from tests.compare import normalized
from tests.conftest import sf_dir

START, END = "2023-05-01", "2023-09-01"


def rows(df):
    return normalized(tuple(r) for r in df.select(*PANEL_COLUMNS).collect())


def test_growing_feed_equals_a_rebuild(spark, store):
    tables = load_shop_tables(spark, sf_dir("sf0.01"), with_feed=True)
    panel = upkeep.KeptPanel(spark, store, START, END)
    panel.build(tables)
    assert rows(storage.read_panel_table(spark, panel.path)) == rows(features.seller_panel(spark, tables, panel_dates(START, END)))
    rewritten = []
    # Made-up cancellations join the real feed, among them one of an order without lines.
    bare = tables.orders.join(tables.items, "order_id", "left_anti").where("status = 'delivered'")
    late = (tables.orders.where("order_id % 50 = 0").unionByName(bare)
            .select(F.lit(-1).cast("long").alias("event_id"), "order_id", F.lit("canceled").alias("status"),
                    F.lit("2024-06-01").cast("timestamp_ntz").alias("event_at"),
                    F.lit("2024-06-01").cast("timestamp_ntz").alias("ingested_at"), F.lit("backoffice").alias("source")))
    for updates in (tables.updates.where("ingested_at < timestamp_ntz '2023-08-01'"), tables.updates,
                    tables.updates.unionByName(late), tables.updates.unionByName(late), tables.updates):
        refreshed = feed.refresh_orders(tables.orders, feed.current_order_status(updates))
        rewritten.append(panel.apply(tables, refreshed))
        whole = features.seller_panel(spark, ShopTables(refreshed, tables.items, tables.sellers, tables.products),
                                      panel_dates(START, END))
        assert rows(storage.read_panel_table(spark, panel.path)) == rows(whole)
    assert rewritten[2] and rewritten[3] == [] and rewritten[4]


def test_only_touched_sellers_are_computed_again(spark, store, monkeypatch):
    tables = load_shop_tables(spark, sf_dir("sf0.01"))
    panel = upkeep.KeptPanel(spark, store, START, END)
    panel.build(tables)
    order = tables.orders.where("status = 'delivered' and purchased_at between '2023-06-10' and '2023-06-20'").join(
        tables.items, "order_id").select("order_id", "seller_id").orderBy("order_id").first()
    added_up = []
    whole = features.panel_of
    monkeypatch.setattr(features, "panel_of", lambda summaries, *args: added_up.append(summaries) or whole(summaries, *args))
    refreshed = tables.orders.withColumn("status", F.when(F.col("order_id") == order.order_id, "lost").otherwise(F.col("status")))
    assert panel.apply(tables, refreshed)
    sellers = {r.seller_id for r in tables.items.where(F.col("order_id") == order.order_id).collect()}
    assert {r.seller_id for r in added_up[0].select("seller_id").distinct().collect()} == sellers


@pytest.fixture()
def stored(spark, store):
    tables = load_shop_tables(spark, sf_dir("sf0.01"))
    bucketed.save_by_order(tables, store, 4, "test_by_order_")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield tables, bucketed.load_by_order(spark, tables, "test_by_order_")
    for name, value in before.items():
        spark.conf.set(name, value)


def test_stored_orders_join_without_moving_rows(spark, stored):
    tables, by_order = stored

    def below_line_join(plan):
        """The part of a plan's text that lies below the join of orders and lines."""
        lines = plan.splitlines()
        depths = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
        top = next(i for i, line in enumerate(lines) if "SortMergeJoin [order_id" in line)
        end = next((i for i in range(top + 1, len(lines)) if depths[i] <= depths[top]), len(lines))
        return "\n".join(lines[top + 1:end])

    def plan(shop):
        panel = features.seller_panel(spark, shop, panel_dates(START, END))
        return below_line_join(panel._jdf.queryExecution().executedPlan().toString())

    assert "Exchange" in plan(tables)
    assert "FileScan" in plan(by_order) and "Exchange" not in plan(by_order)
    assert order_lines(by_order.orders, by_order.items).count() == order_lines(tables.orders, tables.items).count()
