from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features, labels
from churnlens.operators.sales import sale_lines
from churnlens.schema import PANEL_COLUMNS

from tests.fixtures import A, B, D, E, edge_tables, make_tables

REF = date(2017, 7, 1)


def panel_rows(spark, tables, dates=(REF,)):
    panel = features.seller_panel(spark, tables, list(dates))
    return {(r.ref_date, r.seller_id): r for r in panel.collect()}


def test_edge_fixture_panel(spark):
    rows = panel_rows(spark, edge_tables(spark))
    assert set(k[1] for k in rows) == {A, B, D, None}
    a = rows[(REF, A)]
    assert a.last_sale_at == datetime(2017, 6, 30, 23, 59, 59)
    assert (a.revenue, a.order_count, a.item_count, a.product_count, a.freight) == (310.0, 2, 5, 3, 30.0)
    assert (a.revenue_per_order, a.items_per_order, a.freight_per_product, a.freight_per_order) == (155.0, 2, 10.0, 15.0)
    assert a.active_month_ratio == 2 / 6
    assert (a.future_orders, a.churned) == (1, 0)
    b = rows[(REF, B)]
    assert (b.revenue, b.order_count, b.item_count, b.product_count, b.freight) == (80.0, 1, 1, 1, 8.0)
    assert (b.future_orders, b.churned) == (0, 1)
    d = rows[(REF, D)]
    assert d.last_sale_at == datetime(2017, 4, 1)
    assert (d.revenue, d.future_orders, d.churned) == (40.0, 1, 0)
    n = rows[(REF, None)]
    assert n.last_sale_at == datetime(2017, 5, 10, 12)
    assert (n.revenue, n.order_count, n.item_count, n.product_count, n.freight) == (None, 1, 0, 0, None)
    assert (n.revenue_per_order, n.items_per_order, n.freight_per_product, n.freight_per_order) == (None, 0, None, None)
    assert n.active_month_ratio == 1 / 6
    assert (n.future_orders, n.churned) == (0, 1)


def test_snapshot_columns_and_single_date_views_agree(spark):
    tables = edge_tables(spark)
    snap = features.seller_feature_snapshot(spark, tables, REF)
    assert snap.columns == PANEL_COLUMNS[1:13]
    active = {r.seller_id: r.last_sale_at for r in labels.active_sellers_at(tables, REF).collect()}
    assert active == {r.seller_id: r.last_sale_at for r in snap.collect()}
    churn = {r.seller_id: (r.future_orders, r.churned) for r in labels.churn_labels_at(tables, REF).collect()}
    assert churn == {A: (1, 0), B: (0, 1), D: (1, 0), None: (0, 1)}
    recency = {r.seller_id: r.days_since_last_sale for r in labels.seller_recency(tables, REF).collect()}
    assert recency == {A: 1, B: 1, D: 91, None: 52}


def test_duplicate_seller_row_multiplies_sums_only(spark):
    tables = edge_tables(spark, sellers=[(A, "SP"), (A, "SP"), (B, "RJ"), (3, "MG"), (E, "SP")])
    a = panel_rows(spark, tables)[(REF, A)]
    assert (a.revenue, a.item_count, a.order_count, a.product_count) == (620.0, 10, 2, 3)
    lines = sale_lines(tables, REF).where(F.col("seller_id") == A)
    assert lines.count() == 10


def test_ratio_above_one_is_kept(spark):
    # Made-up sales on the 20th of January to June and on July 10, for d = 2017-07-15.
    sales = [f"2017-{m:02d}-20 10:00:00" for m in range(1, 7)] + ["2017-07-10 10:00:00"]
    orders = [(i + 1, "delivered", t, None, None) for i, t in enumerate(sales)]
    items = [(i + 1, A, 11, 10, 1) for i in range(len(sales))]
    tables = make_tables(spark, orders, items, [(A, "SP")], [(11, "toys")])
    row = features.seller_feature_snapshot(spark, tables, "2017-07-15").collect()[0]
    assert row.active_month_ratio == 7 / 6
    months = labels.seller_active_months(tables, "2017-07-15").collect()[0]
    assert (months.active_months, months.active_month_ratio) == (7, 7 / 6)


def test_windows_variant_equals_default_and_takes_parameters(spark):
    tables = edge_tables(spark)
    default = features.seller_feature_snapshot(spark, tables, REF).collect()
    variant = features.seller_feature_snapshot(spark, tables, REF, 6, 3, "delivered",
                                               month_rule=features.YEAR_MONTH).collect()
    assert sorted(default, key=str) == sorted(variant, key=str)
    canceled = features.seller_feature_snapshot(spark, tables, "2017-07-02", 1, 1, "canceled").collect()
    assert [(r.seller_id, r.order_count, r.item_count) for r in canceled] == [(A, 1, 2)]


def test_many_dates_equal_union_of_single_dates(spark):
    tables = edge_tables(spark)
    dates = [date(2017, m, 1) for m in range(4, 10)]
    together = panel_rows(spark, tables, dates)
    separate = {}
    for d in dates:
        separate.update(panel_rows(spark, tables, [d]))
    assert together == separate
    repeated = features.snapshots_for_dates(spark, tables, dates + dates[:2]).count()
    assert repeated == len(together)


def test_future_orders_do_not_change_features(spark):
    tables = edge_tables(spark)
    later = tables.orders.withColumn(
        "purchased_at", F.when(F.col("purchased_at") >= F.lit(datetime(2017, 7, 1)),
                               F.col("purchased_at") + F.expr("INTERVAL 30 DAYS"))
        .otherwise(F.col("purchased_at")))
    moved = type(tables)(later, tables.items, tables.sellers, tables.products)
    before = features.seller_feature_snapshot(spark, tables, REF).collect()
    after = features.seller_feature_snapshot(spark, moved, REF).collect()
    assert sorted(before, key=str) == sorted(after, key=str)


def test_repartitioning_does_not_change_the_panel(spark):
    tables = edge_tables(spark)
    shuffled = type(tables)(tables.orders.repartition(5), tables.items.repartition(7),
                            tables.sellers, tables.products)
    dates = [date(2017, m, 1) for m in range(4, 10)]
    assert panel_rows(spark, tables, dates) == panel_rows(spark, shuffled, dates)


def test_sale_lines_flags_and_lookups(spark):
    lines = sale_lines(edge_tables(spark), REF).collect()
    late = {(r.order_id, r.late) for r in lines}
    assert (1, 1) in late and (2, 0) in late and (7, 0) in late
    assert all(r.late == 0 for r in lines if r.order_id != 1)
    d_rows = [r for r in lines if r.seller_id == D]
    assert [(r.state, r.category) for r in d_rows] == [(None, None)]
    null_rows = [r for r in lines if r.order_id == 8]
    assert [(r.seller_id, r.product_id, r.price) for r in null_rows] == [(None, None, None)]


def test_bad_windows_are_rejected(spark):
    with pytest.raises(ValueError):
        features.seller_panel(spark, edge_tables(spark), [REF], lookback=3, activity=4)


def test_panel_keys_are_unique_and_scoring_sees_training_features(spark):
    import os
    from tests.conftest import data_root
    from churnlens.sources.tables import load_shop_tables
    tables = load_shop_tables(spark, os.path.join(data_root(), "sf0.01"))
    dates = [date(2023, m, 1) for m in range(1, 10)]
    panel = features.seller_panel(spark, tables, dates)
    assert panel.count() == panel.select("ref_date", "seller_id").distinct().count()
    at = date(2023, 5, 1)
    from_panel = panel.where(F.col("ref_date") == at).drop("ref_date", "future_orders", "churned")
    snapshot = features.seller_feature_snapshot(spark, tables, at)
    assert sorted(map(tuple, from_panel.collect()), key=str) == sorted(map(tuple, snapshot.collect()), key=str)


def test_mid_month_dates_equal_union_of_single_dates(spark):
    tables = edge_tables(spark)
    dates = [date(2017, 5, 15), date(2017, 6, 30), date(2017, 7, 1), date(2017, 8, 31), date(2017, 9, 29)]
    together = panel_rows(spark, tables, dates)
    separate = {}
    for d in dates:
        separate.update(panel_rows(spark, tables, [d]))
    assert together == separate
    assert {k[0] for k in together} <= set(dates)
