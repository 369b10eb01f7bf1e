-- Orders with the latest status of the feed where it knows them.
(SELECT s.* REPLACE (coalesce(f.status, s.status) AS status)
 FROM shop_orders s LEFT JOIN ({current}) f ON f.order_id = s.order_id)
