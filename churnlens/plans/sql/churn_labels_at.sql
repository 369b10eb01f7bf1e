-- Active sellers at {d} labelled churned when they have no order in [{d}, {hi}).
WITH active AS ({active}), future AS ({future})
SELECT a.seller_id, coalesce(f.future_orders, 0) AS future_orders,
       CAST(CASE WHEN coalesce(f.future_orders, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM active a
LEFT JOIN future f ON a.seller_id = f.seller_id
