-- Status of each order at {t}: its latest event with event_at at or before then.
WITH events AS (SELECT DISTINCT * FROM order_updates WHERE event_at <= TIMESTAMP '{t}'),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC, ingested_at DESC, event_id DESC) AS rn
    FROM events
)
SELECT order_id, lower(trim(status)) AS status, event_at AS status_at
FROM ranked
WHERE rn = 1
