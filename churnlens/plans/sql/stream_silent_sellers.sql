-- Delivered sales without another one by the same seller up to three months later, once time has passed that.
WITH seen AS (
    SELECT i.seller_id, o.purchased_at, o.status FROM shop_orders o JOIN order_items i USING (order_id)
), sales AS (
    SELECT DISTINCT seller_id, purchased_at AS last_sale_at,
           date_trunc('month', purchased_at) + INTERVAL 3 MONTH
               + (purchased_at - date_trunc('month', purchased_at)) AS silent_from
    FROM seen WHERE status = 'delivered' AND seller_id IS NOT NULL
)
SELECT * FROM sales s
WHERE silent_from < (SELECT max(purchased_at) FROM seen)
  AND NOT EXISTS (SELECT 1 FROM sales n WHERE n.seller_id = s.seller_id AND n.last_sale_at > s.last_sale_at
                                          AND n.last_sale_at <= s.silent_from)
