-- Seller ids on more than one sellers row.
SELECT seller_id, count(*) AS copies FROM sellers GROUP BY seller_id HAVING count(*) > 1
