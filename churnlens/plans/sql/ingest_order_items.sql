-- Distinct order lines of known orders that have a price.
SELECT DISTINCT i.*
FROM order_items i
WHERE i.price IS NOT NULL
  AND i.order_id IN (SELECT order_id FROM shop_orders)
