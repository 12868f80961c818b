-- First failure after the anchor and the first return after it.
, fl AS (
  SELECT s.order_id, min(s.step) AS f_step FROM seq s JOIN anc USING (order_id)
  WHERE s.canon = 'DeliveryFailed' AND s.ts IS NOT NULL AND s.step > anc.a_step GROUP BY 1
), rt AS (
  SELECT s.order_id, min(s.step) AS r_step FROM seq s JOIN fl USING (order_id)
  WHERE s.canon = 'Returned' AND s.ts IS NOT NULL AND s.step > fl.f_step GROUP BY 1
)
SELECT fl.order_id, ms.a_pin AS pin_code, month(ms.pending_ts) AS month, year(ms.pending_ts) AS year,
       f.ts AS failed_ts, f.partner_id AS failed_partner, r.ts AS returned_ts,
       CAST(((2 * date_sub('second', f.ts, r.ts) * 100 + 60) // 120) / 100.0 AS DECIMAL(10,2)) AS minutes_to_return
FROM fl JOIN ms USING (order_id)
JOIN seq f ON f.order_id = fl.order_id AND f.step = fl.f_step
LEFT JOIN rt ON rt.order_id = fl.order_id
LEFT JOIN seq r ON r.order_id = rt.order_id AND r.step = rt.r_step
