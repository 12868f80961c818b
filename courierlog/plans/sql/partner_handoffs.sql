-- Consecutive partners of reassigned orders, per anchor month.
, t AS (SELECT *, partner_id IS NOT NULL AND trim(partner_id, ' ') <> '' AS assigned FROM seq WHERE ts IS NOT NULL)
, asg AS (SELECT order_id, partner_id, min(step) AS fs FROM t WHERE assigned GROUP BY 1, 2)
, r AS (SELECT order_id, list(partner_id ORDER BY fs) AS partners FROM asg GROUP BY 1 HAVING count(*) >= 2)
, x AS (
  SELECT r.order_id, year(ms.pending_ts) AS year, month(ms.pending_ts) AS month, r.partners,
         unnest(range(1, len(r.partners))) AS i
  FROM r LEFT JOIN ms USING (order_id)
)
SELECT year, month, partners[i] AS from_partner, partners[i + 1] AS to_partner,
       CAST(count(*) AS BIGINT) AS n_handoffs, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM x GROUP BY ALL
