-- Orders whose last timed row is not terminal, with minutes of silence to the log end.
, l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY step DESC) AS rn FROM seq WHERE ts IS NOT NULL)
, lend AS (SELECT max(ts) AS e FROM status_events)
SELECT order_id, coalesce(canon, status) AS last_status, ts AS last_ts, partner_id AS last_partner,
       CAST(((2 * date_sub('second', ts, lend.e) * 100 + 60) // 120) / 100.0 AS DECIMAL(14,2)) AS idle_minutes
FROM l, lend
WHERE rn = 1 AND (canon IS NULL OR canon NOT IN (SELECT status FROM status_codes WHERE is_terminal))
