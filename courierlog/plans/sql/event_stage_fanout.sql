-- Every assigned event with each stage row it matches in the one-to-many join.
, j AS (
  SELECT e.*, s.stage, s.cents
  FROM ev e
  LEFT JOIN stc s ON e.order_id = s.order_id AND e.partner_id = s.partner_id AND e.pin_code = s.pin_code
                 AND month(e.ts) = s.month AND year(e.ts) = s.year
  WHERE e.partner_id IS NOT NULL AND e.partner_id <> ''
)
SELECT requestor_id, order_id, partner_id, pin_code, status, ts, month(ts) AS event_month, year(ts) AS event_year,
       stage, CAST(cents / 100.0 AS DECIMAL(10,2)) AS minutes
FROM j
