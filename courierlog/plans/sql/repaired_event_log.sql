-- standalone: the log after its repairs, each distinct row once.
WITH spelling AS (
  SELECT translate(partner_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, partner_id, count(*) AS n
  FROM status_events WHERE partner_id IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT folded, partner_id AS spelled FROM spelling
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, partner_id) = 1
), known AS (
  SELECT order_id,
         CASE WHEN count(DISTINCT requestor_id) FILTER (trim(requestor_id, ' ') <> '') = 1
              THEN max(requestor_id) FILTER (trim(requestor_id, ' ') <> '') END AS only_requestor,
         CASE WHEN count(DISTINCT pin_code) = 1 THEN max(pin_code) END AS only_pin
  FROM status_events WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT DISTINCT
       CASE WHEN coalesce(trim(e.requestor_id, ' '), '') = '' THEN coalesce(k.only_requestor, e.requestor_id) ELSE e.requestor_id END,
       e.order_id, u.spelled, coalesce(e.pin_code, k.only_pin), coalesce(c.status, e.status),
       nullif(e.ts, TIMESTAMP '1970-01-01 00:00:00')
FROM status_events e
LEFT JOIN known k ON k.order_id = e.order_id
LEFT JOIN usual u ON u.folded = translate(e.partner_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
LEFT JOIN status_codes c ON lower(strip_accents(e.status)) = lower(strip_accents(c.status))
