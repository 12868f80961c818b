-- Orders with no timed PendingAssignment row.
SELECT order_id, CAST(count(*) AS BIGINT) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT CASE WHEN partner_id IS NOT NULL AND trim(partner_id, ' ') <> '' THEN partner_id END) AS BIGINT)
         AS n_partners
FROM ev WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(CASE WHEN canon = 'PendingAssignment' AND ts IS NOT NULL THEN 1 END) = 0
