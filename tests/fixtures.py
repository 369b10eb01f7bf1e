"""Small hand-made tables for the churn rules, and helpers to build them."""

from datetime import datetime
from decimal import Decimal

from churnlens.schema import ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS
from churnlens.sources.tables import ShopTables


def ts(text):
    return None if text is None else datetime.fromisoformat(text)


def make_tables(spark, orders, items, sellers, products) -> ShopTables:
    """Build ShopTables from short tuples: ids are small integers, money is decimal."""
    order_rows = [(oid, 1, status, ts(p), None, None, ts(d), ts(pr)) for oid, status, p, d, pr in orders]
    item_rows = [(oid, n + 1, sid, pid, None if price is None else Decimal(str(price)),
                  None if fr is None else Decimal(str(fr)), ts("2017-01-01 00:00:00"))
                 for n, (oid, sid, pid, price, fr) in enumerate(items)]
    seller_rows = [(sid, "01000", "city", state, ts("2016-01-01 00:00:00")) for sid, state in sellers]
    product_rows = [(pid, cat, "title", 1, 1, 1, 1, 1) for pid, cat in products]
    return ShopTables(
        orders=spark.createDataFrame(order_rows, ORDERS),
        items=spark.createDataFrame(item_rows, ORDER_ITEMS),
        sellers=spark.createDataFrame(seller_rows, SELLERS),
        products=spark.createDataFrame(product_rows, PRODUCTS),
    )


# Sellers A..E are 1..5, products p1, p2, p3, p9 are 11, 12, 13, 19, orders o01..o11 are 1..11.
A, B, C, D, E = 1, 2, 3, 4, 5
P1, P2, P3, P9 = 11, 12, 13, 19

EDGE_ORDERS = [
    (1, "delivered", "2017-01-01 00:00:00", "2017-01-10 09:00:00", "2017-01-10 00:00:00"),
    (2, "delivered", "2017-06-30 23:59:59", "2017-07-10 00:00:00", "2017-07-10 00:00:00"),
    (3, "delivered", "2016-12-31 23:59:59", None, None),
    (4, "canceled", "2017-07-01 00:00:00", None, None),
    (5, "delivered", "2017-10-01 00:00:00", None, None),
    (6, "delivered", "2017-03-31 23:59:59", None, None),
    (7, "delivered", "2017-04-01 00:00:00", None, "2017-04-10 00:00:00"),
    (8, "delivered", "2017-05-10 12:00:00", None, None),
    (9, "delivered", "2017-08-10 12:00:00", None, None),
    (10, "shipped", "2017-05-20 12:00:00", None, None),
    (11, "delivered", "2017-09-30 23:59:59", None, None),
]

EDGE_ITEMS = [
    (1, A, P1, 100, 10), (1, A, P1, 100, 10), (1, A, P2, 50, 5),
    (2, A, P3, 30, 3), (2, A, P3, 30, 2), (2, B, P1, 80, 8),
    (3, A, P1, 999, 99),
    (4, A, P1, 10, 1), (4, A, P2, 10, 1),
    (5, B, P1, 10, 1),
    (6, C, P2, 20, 2),
    (7, D, P9, 40, 4),
    (10, E, P2, 60, 6),
    (11, D, P9, 40, 4),
]

EDGE_SELLERS = [(A, "SP"), (B, "RJ"), (C, "MG"), (E, "SP")]
EDGE_PRODUCTS = [(P1, "toys"), (P2, "books"), (P3, None)]


def edge_tables(spark, sellers=EDGE_SELLERS):
    return make_tables(spark, EDGE_ORDERS, EDGE_ITEMS, sellers, EDGE_PRODUCTS)
