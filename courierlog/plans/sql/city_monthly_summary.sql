-- Anchored orders per city of the anchor's PIN and anchor month.
, canc AS (SELECT order_id, max(CASE WHEN canon = 'Cancelled' THEN 1 ELSE 0 END) AS c FROM seq GROUP BY 1)
, per AS (
  SELECT ms.order_id, ms.a_pin, ms.pending_ts, ms.delivered_ts, canc.c,
         CASE WHEN ms.delivered_ts IS NOT NULL
              THEN date_sub('second', ms.pending_ts, ms.delivered_ts) END AS secs
  FROM ms JOIN canc USING (order_id)
)
SELECT p.city, month(per.pending_ts) AS month, year(per.pending_ts) AS year,
       CAST(count(*) AS BIGINT) AS n_orders, CAST(count(per.delivered_ts) AS BIGINT) AS n_delivered,
       CAST(sum(per.c) AS BIGINT) AS n_cancelled,
       CAST(((2 * sum(per.c) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS cancel_rate,
       CASE WHEN count(per.secs) = 0 THEN NULL
            ELSE CAST(((200 * sum(per.secs) + 60 * count(per.secs)) // (120 * count(per.secs))) / 100.0 AS DECIMAL(10,2)) END
         AS mean_deliver_minutes
FROM per LEFT JOIN pin_areas p ON p.pin_code = per.a_pin
GROUP BY 1, 2, 3
