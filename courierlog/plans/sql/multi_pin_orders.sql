-- Orders carrying more than one PIN, with the anchor's PIN.
, p AS (
  SELECT order_id, count(DISTINCT pin_code) AS n, list_sort(list(DISTINCT pin_code) FILTER (WHERE pin_code IS NOT NULL)) AS pins
  FROM ev WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT p.order_id, CAST(p.n AS BIGINT) AS n_pins, p.pins, ms.a_pin AS anchor_pin
FROM p LEFT JOIN ms USING (order_id) WHERE p.n >= 2
