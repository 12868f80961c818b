-- Wait from anchor to the first cancellation after it, and whether acceptance came first.
, c AS (
  SELECT s.order_id, min(s.step) AS c_step FROM seq s JOIN anc USING (order_id)
  WHERE s.canon = 'Cancelled' AND s.ts IS NOT NULL AND s.step > anc.a_step GROUP BY s.order_id
)
SELECT ms.order_id, ms.a_pin AS pin_code, month(ms.pending_ts) AS month, year(ms.pending_ts) AS year,
       CAST(((2 * date_sub('second', ms.pending_ts, r.ts) * 100 + 60) // 120) / 100.0 AS DECIMAL(10,2)) AS wait_minutes,
       coalesce(acc.x_step < c.c_step, false) AS was_accepted, r.partner_id AS cancel_partner
FROM c JOIN ms USING (order_id) JOIN seq r ON r.order_id = c.order_id AND r.step = c.c_step
LEFT JOIN acc ON acc.order_id = c.order_id
