"""Declared schemas of the input tables and of the outputs, and the feature list."""

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("approved_at", T.TimestampNTZType()),
    T.StructField("shipped_at", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("promised_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("freight", T.DecimalType(12, 2)),
    T.StructField("shipping_limit_at", T.TimestampNTZType()),
])

SELLERS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("zip_prefix", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("joined_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("photos", T.IntegerType()),
    T.StructField("weight_g", T.IntegerType()),
    T.StructField("length_cm", T.IntegerType()),
    T.StructField("height_cm", T.IntegerType()),
    T.StructField("width_cm", T.IntegerType()),
])

ORDER_UPDATES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

TABLE_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_updates": ORDER_UPDATES,
    "order_updates_archive": ORDER_UPDATES,
}

# The ten model features, in the order the tree sees them.
FEATURES = [
    "revenue",
    "order_count",
    "item_count",
    "product_count",
    "freight",
    "revenue_per_order",
    "items_per_order",
    "freight_per_product",
    "freight_per_order",
    "active_month_ratio",
]

LABEL = "churned"

SNAPSHOT = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("last_sale_at", T.TimestampNTZType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("item_count", T.LongType()),
    T.StructField("product_count", T.LongType()),
    T.StructField("freight", T.DoubleType()),
    T.StructField("revenue_per_order", T.DoubleType()),
    T.StructField("items_per_order", T.LongType()),
    T.StructField("freight_per_product", T.DoubleType()),
    T.StructField("freight_per_order", T.DoubleType()),
    T.StructField("active_month_ratio", T.DoubleType()),
])

SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()

PANEL = T.StructType(
    [T.StructField("ref_date", T.DateType())]
    + SNAPSHOT.fields
    + [
        T.StructField("future_orders", T.LongType()),
        T.StructField("churned", T.IntegerType()),
    ]
)

PANEL_COLUMNS = PANEL.fieldNames()

SCORES = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("churn_prob", T.DoubleType()),
])


def require_columns(df, columns, what="input"):
    """Raise ValueError naming the columns of `columns` that `df` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns: {', '.join(missing)}")
    return df
