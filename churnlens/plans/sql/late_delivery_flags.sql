-- Every order with late = 1 when delivered strictly after the promised date.
SELECT order_id, CAST(CASE WHEN delivered_at > promised_at THEN 1 ELSE 0 END AS INTEGER) AS late
FROM shop_orders
