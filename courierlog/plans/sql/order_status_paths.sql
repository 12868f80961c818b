-- Each order's statuses in event order.
SELECT order_id, list(coalesce(canon, status) ORDER BY step) AS path, CAST(count(*) AS BIGINT) AS n_events,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM seq WHERE ts IS NOT NULL GROUP BY 1
