-- Daily partner statistics under the documented rules: every event of an order takes its anchor's bucket
-- (or its first timed row's), counts once, and stage means are plain means of stage rows.
, firsts AS (
  SELECT order_id, ts AS f_ts, pin_code AS f_pin FROM seq s
  WHERE ts IS NOT NULL AND step = (SELECT min(step) FROM seq t WHERE t.order_id = s.order_id AND t.ts IS NOT NULL)
), bucketed AS (
  SELECT e.order_id, e.partner_id, e.status, e.canon,
         CASE WHEN ms.order_id IS NOT NULL THEN ms.a_pin ELSE f.f_pin END AS pin_code,
         CASE WHEN ms.order_id IS NOT NULL THEN ms.pending_ts ELSE f.f_ts END AS bts
  FROM seq e LEFT JOIN ms ON ms.order_id = e.order_id LEFT JOIN firsts f ON f.order_id = e.order_id
  UNION ALL
  SELECT order_id, partner_id, status, canon, pin_code, ts FROM ev WHERE order_id IS NULL
), evg AS (
  SELECT pin_code, partner_id, CAST(bts AS DATE) AS order_date,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'PendingAssignment' THEN 1 ELSE 0 END) AS BIGINT) AS total_pending_assignment,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Accepted' THEN 1 ELSE 0 END) AS BIGINT) AS total_accepted,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'HeadingforPickup' THEN 1 ELSE 0 END) AS BIGINT) AS total_heading_for_pickup,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'ArrivedatPickup' THEN 1 ELSE 0 END) AS BIGINT) AS total_arrived_at_pickup,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'PickedUp' THEN 1 ELSE 0 END) AS BIGINT) AS total_picked_up,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'OutforDelivery' THEN 1 ELSE 0 END) AS BIGINT) AS total_out_for_delivery,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'ArrivedatDoorStep' THEN 1 ELSE 0 END) AS BIGINT) AS total_arrived_at_doorstep,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS total_delivered,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Dropped' THEN 1 ELSE 0 END) AS BIGINT) AS total_dropped,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'DelayedatPickup' THEN 1 ELSE 0 END) AS BIGINT) AS total_delayed_at_pickup,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'DeliveryFailed' THEN 1 ELSE 0 END) AS BIGINT) AS total_delivery_failed,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'ReturningtoStore' THEN 1 ELSE 0 END) AS BIGINT) AS total_returning_to_store,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Returned' THEN 1 ELSE 0 END) AS BIGINT) AS total_returned,
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS total_cancelled
  FROM bucketed WHERE partner_id IS NOT NULL AND partner_id <> ''
  GROUP BY 1, 2, 3
), stg AS (
  SELECT s.pin_code, s.partner_id, CAST(ms.pending_ts AS DATE) AS order_date,
         CAST(((2 * sum(CASE WHEN stage = 'ACCEPT' THEN cents END) + count(CASE WHEN stage = 'ACCEPT' THEN 1 END)) // (2 * count(CASE WHEN stage = 'ACCEPT' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_accept,
       CAST(((2 * sum(CASE WHEN stage = 'PICKUP' THEN cents END) + count(CASE WHEN stage = 'PICKUP' THEN 1 END)) // (2 * count(CASE WHEN stage = 'PICKUP' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_pickup,
       CAST(((2 * sum(CASE WHEN stage = 'DOORSTEP' THEN cents END) + count(CASE WHEN stage = 'DOORSTEP' THEN 1 END)) // (2 * count(CASE WHEN stage = 'DOORSTEP' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_arrive_at_doorstep,
       CAST(((2 * sum(CASE WHEN stage = 'DELIVER' THEN cents END) + count(CASE WHEN stage = 'DELIVER' THEN 1 END)) // (2 * count(CASE WHEN stage = 'DELIVER' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_deliver
  FROM stc s JOIN ms USING (order_id) GROUP BY 1, 2, 3
)
SELECT evg.*, stg.time_to_accept, stg.time_to_pickup, stg.time_to_arrive_at_doorstep, stg.time_to_deliver
FROM evg LEFT JOIN stg ON evg.pin_code IS NOT DISTINCT FROM stg.pin_code AND evg.partner_id = stg.partner_id
  AND evg.order_date IS NOT DISTINCT FROM stg.order_date
