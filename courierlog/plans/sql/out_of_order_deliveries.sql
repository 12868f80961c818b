-- Orders whose last delivery precedes their first pending event.
, o AS (
  SELECT order_id, min(CASE WHEN canon = 'PendingAssignment' THEN ts END) AS first_pending_ts,
         max(CASE WHEN canon = 'Delivered' THEN ts END) AS last_delivered_ts
  FROM ev WHERE order_id IS NOT NULL AND ts IS NOT NULL GROUP BY order_id
)
SELECT order_id, first_pending_ts, last_delivered_ts,
       CAST(sign(date_sub('second', first_pending_ts, last_delivered_ts))
            * ((2 * abs(date_sub('second', first_pending_ts, last_delivered_ts)) * 100 + 60) // 120) / 100.0
            AS DECIMAL(14,2)) AS minutes
FROM o WHERE last_delivered_ts < first_pending_ts
