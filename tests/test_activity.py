"""Spells, silences and time to the next order on hand-made sales; stored summaries of months."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from churnlens.functions.dates import month_index
from churnlens.operators import activity, reports
from churnlens.sources.keyed import KeyedTable
from churnlens.sources.tables import load_shop_tables
from churnlens.streaming import feed_stream
from tests.conftest import sf_dir
from tests.fixtures import make_tables, ts


def sales(spark, orders):
    """Tables of one-line orders: (seller, purchased_at, status)."""
    return make_tables(spark, [(i, status, at, None, None) for i, (_, at, status) in enumerate(orders)],
                       [(i, seller, 1, 10, 1) for i, (seller, _, _) in enumerate(orders)], [], [])


def test_spells_and_pauses(spark):
    tables = sales(spark, [(1, at, "delivered") for at in (
        "2020-11-30 23:59:59", "2020-12-01 00:00:00", "2020-12-31 10:00:00", "2021-01-05 00:00:00", "2021-04-01 00:00:00")]
        + [(1, "2021-02-01 00:00:00", "canceled"), (2, "2021-02-01 00:00:00", "delivered"),
           (None, "2021-02-01 00:00:00", "delivered")])
    twice = tables.items.unionAll(tables.items)
    for items in (tables.items, twice):
        spells = activity.activity_spells(activity.ShopTables(tables.orders, items, None, None)).collect()
        assert sorted(map(tuple, spells)) == [
            (1, date(2020, 11, 1), 3, 4, 2), (1, date(2021, 4, 1), 1, 1, None), (2, date(2021, 2, 1), 1, 1, None)]


def test_time_to_next_order_with_open_cases(spark):
    sold = "delivered"
    tables = sales(spark, [(s, "2021-02-10 12:00:00", sold) for s in (1, 2, 3, 4)] + [
        (1, "2021-03-01 09:00:00", "canceled"),  # day 0
        (2, "2021-03-06 23:00:00", sold),        # day 5
        (3, "2021-03-11 00:00:00", sold),        # day 10, the last purchase of all
        (5, "2020-10-01 00:00:00", sold)])       # not active
    rows = activity.time_to_next_order(spark, tables, ["2021-03-01", "2021-05-01"]).orderBy("day").collect()
    # Seller 4 stays at risk to the end.
    assert [(r.day, r.at_risk, r.sold) for r in rows] == [(0, 4, 1), (5, 3, 1), (10, 2, 1)]
    assert [r.still_silent for r in rows] == pytest.approx([3 / 4, 2 / 4, 1 / 4])


def test_counts_of_spans_come_from_saved_months(spark, store):
    tables = load_shop_tables(spark, sf_dir("sf0.1"))
    path = store + "/months"
    activity.save_monthly_counts(tables, path, "2023-01-01", "2023-03-01")
    before = activity.counts_for_spans(spark, path).collect()
    assert len(before) == 6
    activity.save_monthly_counts(tables, path, "2023-04-01")
    after = {(r.from_month, r.to_month): r for r in activity.counts_for_spans(spark, path).collect()}
    assert len(after) == 10 and all(after[r.from_month, r.to_month] == r for r in before)
    lines = (tables.orders.where("status = 'delivered'").join(tables.items, "order_id")
             .withColumn("m", month_index("purchased_at") - month_index(F.lit(date(2023, 1, 1))) + 1))
    for (first, last), row in after.items():
        exact = lines.where(F.col("m").between(first.month, last.month)).agg(
            F.count_distinct("seller_id"), F.count_distinct("product_id"), F.count_distinct("order_id")).first()
        assert (row.sellers, row.products) == pytest.approx((exact[0], exact[1]), rel=0.05) and row.orders == exact[2]
    monthly = {r.month: r.orders for r in reports.monthly_active_sellers(tables).collect()}
    assert after[date(2023, 4, 1), date(2023, 4, 1)].orders == monthly[date(2023, 4, 1)]


def test_late_lines_withdraw_silences_and_restarts_lose_nothing(spark, store):
    orders = [(1, "2021-01-31 10:00:00", "delivered"), (1, "2021-05-01 10:00:00", "delivered"),
              (2, "2021-01-10 08:00:00", "delivered"), (2, "2021-04-10 08:00:01", "delivered"),
              (3, "2021-01-31 10:00:00", "delivered"), (3, "2021-03-01 00:00:00", "shipped"),
              (9, "2021-05-01 10:00:01", "canceled"), (1, "2021-03-05 00:00:00", "delivered")]
    tables = sales(spark, orders)
    months = KeyedTable(store + "/months", ["seller_id", "month"], feed_stream.SELLER_MONTHS)

    def arrive(*ids):
        tables.items.where(F.col("order_id").isin(*ids)).coalesce(1).write.mode("append").parquet(store + "/lines")
        feed_stream.stream_seller_months(spark, store + "/lines", tables.orders, months, store + "/checkpoint")
        found = activity.silences(months.read(spark)).collect()
        assert len({(r.seller_id, r.last_sale_at) for r in found}) == len(found)
        return sorted((r.seller_id, r.last_sale_at, r.silent_from) for r in found)

    # Three months after the 31st of January is the 1st of May, to the second; the clock stands there.
    assert arrive(0, 1, 2, 4) == [(2, ts("2021-01-10 08:00:00"), ts("2021-04-10 08:00:00"))]
    silent = [(2, ts("2021-01-10 08:00:00"), ts("2021-04-10 08:00:00")),
              (3, ts("2021-01-31 10:00:00"), ts("2021-05-01 10:00:00"))]
    assert arrive(3, 5, 6) == silent
    assert arrive(3, 3, 0) == silent
    orders.append((2, "2021-04-01 00:00:00", "delivered"))
    tables = sales(spark, orders)
    assert arrive(8, 7) == silent[1:]
    empty = months.read(spark).limit(0)
    assert activity.silences(empty).count() == 0
