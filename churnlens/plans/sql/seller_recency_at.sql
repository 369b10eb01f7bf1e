-- Whole days from each active seller's last sale date to {d}.
WITH active AS ({active})
SELECT seller_id, last_sale_at,
       CAST(date_diff('day', CAST(last_sale_at AS DATE), DATE '{d}') AS INTEGER) AS days_since_last_sale
FROM active
