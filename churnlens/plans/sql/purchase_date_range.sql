-- First and last purchase time over orders of every status.
SELECT min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM shop_orders
