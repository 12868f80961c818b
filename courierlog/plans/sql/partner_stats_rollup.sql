-- Assigned events in documented buckets rolled up three ways.
, firsts AS (
  SELECT order_id, ts AS f_ts, pin_code AS f_pin FROM seq s
  WHERE ts IS NOT NULL AND step = (SELECT min(step) FROM seq t WHERE t.order_id = s.order_id AND t.ts IS NOT NULL)
), bucketed AS (
  SELECT e.order_id, e.partner_id, e.status, e.canon,
         CASE WHEN ms.order_id IS NOT NULL THEN ms.a_pin ELSE f.f_pin END AS pin_code,
         CASE WHEN ms.order_id IS NOT NULL THEN ms.pending_ts ELSE f.f_ts END AS bts
  FROM seq e LEFT JOIN ms ON ms.order_id = e.order_id LEFT JOIN firsts f ON f.order_id = e.order_id
  UNION ALL
  SELECT order_id, partner_id, status, canon, pin_code, ts FROM ev WHERE order_id IS NULL
)
, e AS (SELECT *, year(bts) AS year, month(bts) AS month FROM bucketed WHERE partner_id IS NOT NULL AND partner_id <> '')
SELECT CASE grouping(pin_code, partner_id, year, month) WHEN 0 THEN 'pin_partner' WHEN 8 THEN 'partner' ELSE 'month' END
         AS level,
       pin_code, partner_id, year, month, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(count(CASE WHEN canon = 'Delivered' THEN 1 END) AS BIGINT) AS n_delivered
FROM e GROUP BY GROUPING SETS ((pin_code, partner_id, year, month), (partner_id, year, month), (year, month))
