-- Steps between neighbouring distinct rows of an order, per pair of statuses.
, u AS (SELECT DISTINCT order_id, ts, rnk, partner_id, pin_code, requestor_id, status, coalesce(canon, status) AS label
        FROM seq WHERE ts IS NOT NULL)
, n AS (SELECT order_id, ts, label, row_number() OVER (PARTITION BY order_id
          ORDER BY ts, rnk, partner_id NULLS FIRST, pin_code NULLS FIRST, requestor_id NULLS FIRST, status NULLS FIRST) AS k FROM u)
, t AS (SELECT a.order_id, a.label AS from_status, b.label AS to_status, date_sub('second', a.ts, b.ts) AS secs
        FROM n a JOIN n b ON b.order_id = a.order_id AND b.k = a.k + 1)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT order_id) AS n_orders,
       CAST((CAST(2 * quantile_cont(secs, 0.5) AS BIGINT) * 200 + 120) // 240 / 100.0 AS DECIMAL(14,2)) AS median_minutes
FROM t GROUP BY from_status, to_status
