-- standalone: PINs served per partner and month, and the PIN with most orders.
WITH e AS (
  SELECT partner_id, year(ts) AS y, month(ts) AS m, pin_code, order_id FROM status_events
  WHERE ts IS NOT NULL AND pin_code IS NOT NULL AND partner_id IS NOT NULL AND trim(partner_id, ' ') <> ''
), pp AS (SELECT partner_id, y, m, pin_code, count(DISTINCT order_id) AS n FROM e GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY partner_id, y, m ORDER BY n DESC, pin_code ASC) AS rn,
               count(*) OVER (PARTITION BY partner_id, y, m) AS n_pins FROM pp)
SELECT partner_id, y AS year, m AS month, CAST(n_pins AS BIGINT) AS n_pins, pin_code AS top_pin,
       CAST(n AS BIGINT) AS top_pin_orders
FROM r WHERE rn = 1
