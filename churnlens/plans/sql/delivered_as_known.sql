-- Orders o known to be delivered at c.ref_date: the latest change that had happened and arrived by then says so.
(c.ref_date, o.order_id) IN (
    SELECT k.ref_date, k.order_id
    FROM (
        SELECT CAST(g AS DATE) AS ref_date, u.order_id,
               arg_max(lower(trim(u.status)), (u.event_at, u.ingested_at, u.event_id, u.live)) AS status
        FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(g)
        JOIN (SELECT *, 1 AS live FROM order_updates
              UNION ALL SELECT *, 0 AS live FROM order_updates_archive) u
          ON u.event_at < g AND u.ingested_at < g
        GROUP BY ALL
    ) k
    WHERE k.status = 'delivered')
