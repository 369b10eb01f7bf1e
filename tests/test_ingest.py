from datetime import datetime
from decimal import Decimal

from churnlens.operators import integrity
from churnlens.schema import ORDER_ITEMS, ORDERS
from churnlens.sources.ingest import split_order_items, split_orders

from tests.fixtures import edge_tables


def test_orders_quarantine_reasons(spark):
    when = datetime(2023, 1, 1)
    raw = spark.createDataFrame([
        (1, 9, "delivered", when, None, None, None, None),
        (2, 9, "Delivered", when, None, None, None, None),
        (2, 9, "shipped", when, None, None, None, None),
        (3, 9, "created", None, None, None, None, None),
        (None, 9, "created", when, None, None, None, None),
    ], ORDERS)
    accepted, rejected = split_orders(raw)
    assert [(r.order_id, r.status) for r in accepted.collect()] == [(1, "delivered")]
    reasons = sorted((r.order_id or 0, r.reason) for r in rejected.collect())
    assert reasons == [(0, "null order_id"), (2, "repeated order_id"), (2, "repeated order_id"),
                       (3, "null purchased_at")]


def test_items_quarantine_and_copies(spark):
    orders = spark.createDataFrame([(1, 9, "delivered", datetime(2023, 1, 1), None, None, None, None)], ORDERS)
    when = datetime(2023, 1, 2)
    raw = spark.createDataFrame([
        (1, 1, 7, 70, Decimal("10.00"), Decimal("1.00"), when),
        (1, 1, 7, 70, Decimal("10.00"), Decimal("1.00"), when),
        (1, 2, 7, None, Decimal("5.00"), None, when),
        (1, 3, 7, 71, None, Decimal("1.00"), when),
        (8, 1, 7, 70, Decimal("10.00"), Decimal("1.00"), when),
    ], ORDER_ITEMS)
    accepted, rejected = split_order_items(raw, orders)
    assert sorted(r.line_no for r in accepted.collect()) == [1, 2]
    assert sorted((r.order_id, r.reason) for r in rejected.collect()) == [(1, "null price"), (8, "unknown order")]


def test_integrity_report_counts(spark):
    tables = edge_tables(spark, sellers=[(1, "SP"), (1, "SP"), (2, "RJ"), (3, "MG"), (5, "SP")])
    report = {r.check_name: r.defects for r in integrity.data_integrity_report(tables).collect()}
    assert report["orders_without_lines"] == 2
    assert report["orphan_lines"] == 0
    assert report["unknown_seller_lines"] == 2
    assert report["unknown_product_lines"] == 2
    assert report["repeated_line_rows"] == 0
    assert report["repeated_seller_keys"] == 1
    assert report["null_product_lines"] == 0
    assert report["nonstandard_status_orders"] == 0
    dup = integrity.seller_duplicate_impact(tables.sellers).collect()
    assert [(r.seller_id, r.copies) for r in dup] == [(1, 2)]
