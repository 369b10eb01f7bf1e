-- Panel rows of known sellers: the ten features in order and the label.
WITH panel AS ({panel})
SELECT ref_date, seller_id, revenue, order_count, item_count, product_count, freight,
       revenue_per_order, items_per_order, freight_per_product, freight_per_order,
       active_month_ratio, churned
FROM panel
WHERE seller_id IS NOT NULL
