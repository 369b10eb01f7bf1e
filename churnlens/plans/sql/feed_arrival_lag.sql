-- Per day of event_at: distinct events, those ingested over 24 hours late, and the worst lag.
WITH events AS (SELECT DISTINCT * FROM order_updates)
SELECT CAST(event_at AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_at) > 86400000000) AS late_events,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(event_at)) / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM events
GROUP BY 1
