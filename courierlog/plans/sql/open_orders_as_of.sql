-- Latest row at or before 2025-07-01 of each order still open then.
, l AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY step DESC) AS rn
  FROM seq WHERE ts <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT order_id, coalesce(canon, status) AS status, ts AS status_ts, partner_id, pin_code
FROM l WHERE rn = 1 AND (canon IS NULL OR canon NOT IN (SELECT status FROM status_codes WHERE is_terminal))
