-- Consecutive status pairs in each order's history of distinct events.
WITH events AS (
    SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, event_at, ingested_at
    FROM order_updates
), steps AS (
    SELECT lag(status) OVER (PARTITION BY order_id ORDER BY event_at, ingested_at, event_id) AS from_status,
           status AS to_status
    FROM events
)
SELECT from_status, to_status, count(*) AS transitions
FROM steps
GROUP BY from_status, to_status
