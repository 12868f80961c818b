-- standalone: days worked, events and orders per partner and month.
SELECT partner_id, year(ts) AS year, month(ts) AS month,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, min(ts) AS first_ts, max(ts) AS last_ts
FROM status_events
WHERE ts IS NOT NULL AND partner_id IS NOT NULL AND trim(partner_id, ' ') <> ''
GROUP BY 1, 2, 3
