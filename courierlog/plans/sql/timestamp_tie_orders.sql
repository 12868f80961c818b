-- standalone: orders with several distinct rows in one second.
WITH d AS (
  SELECT DISTINCT requestor_id, order_id, partner_id, pin_code, status, ts FROM status_events
  WHERE order_id IS NOT NULL AND ts IS NOT NULL
), s AS (SELECT order_id, ts, count(*) AS n FROM d GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT order_id, CAST(count(*) AS BIGINT) AS tie_seconds, CAST(max(n) AS BIGINT) AS max_rows_in_second FROM s GROUP BY 1
