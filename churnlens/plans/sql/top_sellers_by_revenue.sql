-- The ten known sellers with the highest snapshot revenue at {d}; ties to the smaller id.
WITH snap AS ({snapshot})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS INTEGER) AS position,
       seller_id, revenue, order_count
FROM snap
WHERE seller_id IS NOT NULL AND revenue IS NOT NULL
QUALIFY row_number() OVER (ORDER BY revenue DESC, seller_id ASC) <= 10
