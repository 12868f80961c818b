-- Waits from the first pending event to the next status of another kind, else to the last event.
, nxt AS (SELECT s.order_id, min(s.step) AS e_step FROM seq s JOIN anc USING (order_id)
          WHERE s.ts IS NOT NULL AND s.step > anc.a_step AND s.canon <> 'PendingAssignment' GROUP BY s.order_id)
, lst AS (SELECT order_id, max(step) AS l_step FROM seq WHERE ts IS NOT NULL GROUP BY order_id)
, wait AS (SELECT p.city, date_sub('second', a.ts, e.ts) // 60 AS minute, nxt.e_step IS NOT NULL AND e.canon = 'Cancelled' AS gave_up
           FROM anc JOIN seq a ON a.order_id = anc.order_id AND a.step = anc.a_step
           JOIN lst ON lst.order_id = anc.order_id LEFT JOIN nxt ON nxt.order_id = anc.order_id
           JOIN seq e ON e.order_id = anc.order_id AND e.step = coalesce(nxt.e_step, lst.l_step)
           LEFT JOIN pin_areas p ON p.pin_code = a.pin_code)
, gone AS (SELECT city, minute, count(*) AS n FROM wait WHERE gave_up AND minute <= 1440 GROUP BY city, minute)
, risk AS (SELECT g.city, g.minute, count(*) AS n_waiting, any_value(g.n) AS n_gave_up
           FROM gone g JOIN wait w ON w.city IS NOT DISTINCT FROM g.city AND w.minute BETWEEN g.minute AND 1440 GROUP BY g.city, g.minute)
SELECT city, minute, n_waiting, n_gave_up, product(1 - n_gave_up / n_waiting) OVER (PARTITION BY city ORDER BY minute) AS share_waiting FROM risk
