-- Anchored orders per anchor PIN and month reaching each milestone.
, canc AS (
  SELECT DISTINCT s.order_id FROM seq s JOIN anc USING (order_id)
  WHERE s.canon = 'Cancelled' AND s.ts IS NOT NULL AND s.step > anc.a_step
)
SELECT a_pin AS pin_code, month(pending_ts) AS month, year(pending_ts) AS year,
       CAST(count(*) AS BIGINT) AS n_orders, CAST(count(accepted_ts) AS BIGINT) AS n_accepted,
       CAST(count(picked_up_ts) AS BIGINT) AS n_picked_up, CAST(count(doorstep_ts) AS BIGINT) AS n_at_doorstep,
       CAST(count(delivered_ts) AS BIGINT) AS n_delivered, CAST(count(canc.order_id) AS BIGINT) AS n_cancelled,
       count(delivered_ts) / count(*) AS delivered_share
FROM ms LEFT JOIN canc USING (order_id)
GROUP BY 1, 2, 3
