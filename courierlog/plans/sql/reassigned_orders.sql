-- Orders worked by two or more assigned partners, in order of first appearance.
, t AS (SELECT *, partner_id IS NOT NULL AND trim(partner_id, ' ') <> '' AS assigned FROM seq WHERE ts IS NOT NULL)
, asg AS (SELECT order_id, partner_id, min(step) AS fs FROM t WHERE assigned GROUP BY 1, 2)
, lst AS (SELECT order_id, arg_max(partner_id, step) AS final_partner FROM t WHERE assigned GROUP BY 1)
, dr AS (SELECT order_id, count(CASE WHEN canon = 'Dropped' THEN 1 END) AS n_drops FROM t GROUP BY 1)
SELECT a.order_id, CAST(count(*) AS BIGINT) AS n_partners, list(a.partner_id ORDER BY a.fs) AS partners,
       CAST(dr.n_drops AS BIGINT) AS n_drops, lst.final_partner
FROM asg a JOIN dr USING (order_id) JOIN lst USING (order_id)
GROUP BY a.order_id, dr.n_drops, lst.final_partner
HAVING count(*) >= 2
