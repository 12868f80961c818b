WITH codes AS (
  SELECT status AS cs, status_rank AS code_rank FROM status_codes
), ev AS (
  SELECT e.requestor_id, e.order_id, e.partner_id, e.pin_code, e.status, e.ts,
         c.cs AS canon, coalesce(c.code_rank, -1) AS rnk
  FROM status_events e
  LEFT JOIN codes c ON lower(strip_accents(e.status)) = lower(strip_accents(c.cs))
), seq AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY ts ASC NULLS LAST, rnk ASC NULLS FIRST, partner_id ASC NULLS FIRST,
               pin_code ASC NULLS FIRST, requestor_id ASC NULLS FIRST, status ASC NULLS FIRST) AS step
  FROM ev WHERE order_id IS NOT NULL
), anc AS (
  SELECT order_id, min(step) AS a_step FROM seq
  WHERE canon = 'PendingAssignment' AND ts IS NOT NULL GROUP BY order_id
), acc AS (
  SELECT s.order_id, min(s.step) AS x_step FROM seq s JOIN anc USING (order_id)
  WHERE s.canon = 'Accepted' AND s.ts IS NOT NULL AND s.step > anc.a_step GROUP BY s.order_id
), dlv AS (
  SELECT s.order_id, min(s.step) AS x_step FROM seq s JOIN anc USING (order_id)
  WHERE s.canon = 'Delivered' AND s.ts IS NOT NULL AND s.step > anc.a_step GROUP BY s.order_id
), pck AS (
  SELECT s.order_id, min(s.step) AS x_step FROM seq s JOIN acc USING (order_id)
  WHERE s.canon = 'PickedUp' AND s.ts IS NOT NULL AND s.step > acc.x_step GROUP BY s.order_id
), drs AS (
  SELECT s.order_id, min(s.step) AS x_step FROM seq s JOIN pck USING (order_id)
  WHERE s.canon = 'ArrivedatDoorStep' AND s.ts IS NOT NULL AND s.step > pck.x_step GROUP BY s.order_id
), ms AS (
  SELECT anc.order_id, a.ts AS pending_ts, a.pin_code AS a_pin, a.requestor_id AS a_req, a.partner_id AS a_partner,
         ra.ts AS accepted_ts, ra.partner_id AS accepted_partner,
         rp.ts AS picked_up_ts, rp.partner_id AS picked_up_partner,
         rd.ts AS doorstep_ts, rd.partner_id AS doorstep_partner,
         rv.ts AS delivered_ts, rv.partner_id AS delivered_partner
  FROM anc
  JOIN seq a ON a.order_id = anc.order_id AND a.step = anc.a_step
  LEFT JOIN acc ON acc.order_id = anc.order_id
  LEFT JOIN seq ra ON ra.order_id = acc.order_id AND ra.step = acc.x_step
  LEFT JOIN pck ON pck.order_id = anc.order_id
  LEFT JOIN seq rp ON rp.order_id = pck.order_id AND rp.step = pck.x_step
  LEFT JOIN drs ON drs.order_id = anc.order_id
  LEFT JOIN seq rd ON rd.order_id = drs.order_id AND rd.step = drs.x_step
  LEFT JOIN dlv ON dlv.order_id = anc.order_id
  LEFT JOIN seq rv ON rv.order_id = dlv.order_id AND rv.step = dlv.x_step
), st AS (
  SELECT order_id, a_pin AS pin_code, accepted_partner AS partner_id, month(pending_ts) AS month, year(pending_ts) AS year,
         'ACCEPT' AS stage, date_sub('second', pending_ts, accepted_ts) AS secs
  FROM ms WHERE accepted_ts IS NOT NULL AND accepted_partner IS NOT NULL
  UNION ALL
  SELECT order_id, a_pin, picked_up_partner, month(pending_ts), year(pending_ts), 'PICKUP',
         date_sub('second', accepted_ts, picked_up_ts)
  FROM ms WHERE picked_up_ts IS NOT NULL AND picked_up_partner IS NOT NULL
  UNION ALL
  SELECT order_id, a_pin, doorstep_partner, month(pending_ts), year(pending_ts), 'DOORSTEP',
         date_sub('second', picked_up_ts, doorstep_ts)
  FROM ms WHERE doorstep_ts IS NOT NULL AND doorstep_partner IS NOT NULL
  UNION ALL
  SELECT order_id, a_pin, delivered_partner, month(pending_ts), year(pending_ts), 'DELIVER',
         date_sub('second', pending_ts, delivered_ts)
  FROM ms WHERE delivered_ts IS NOT NULL AND delivered_partner IS NOT NULL
), stc AS (
  SELECT *, (2 * secs * 100 + 60) // 120 AS cents FROM st
)
