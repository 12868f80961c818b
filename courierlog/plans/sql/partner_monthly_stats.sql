-- Partner statistics as the original procedure computes them: each assigned event left-joined
-- to the stage rows of its order, partner, PIN and own month, then grouped by the event's bucket.
, j AS (
  SELECT e.*, s.stage, s.cents
  FROM ev e
  LEFT JOIN stc s ON e.order_id = s.order_id AND e.partner_id = s.partner_id AND e.pin_code = s.pin_code
                 AND month(e.ts) = s.month AND year(e.ts) = s.year
  WHERE e.partner_id IS NOT NULL AND e.partner_id <> ''
)
SELECT pin_code, partner_id, month(ts) AS month, year(ts) AS year,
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
       CAST(sum(CASE WHEN status IS NULL THEN NULL WHEN canon = 'Cancelled' THEN 1 ELSE 0 END) AS BIGINT) AS total_cancelled,
       CAST(((2 * sum(CASE WHEN stage = 'ACCEPT' THEN cents END) + count(CASE WHEN stage = 'ACCEPT' THEN 1 END)) // (2 * count(CASE WHEN stage = 'ACCEPT' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_accept,
       CAST(((2 * sum(CASE WHEN stage = 'PICKUP' THEN cents END) + count(CASE WHEN stage = 'PICKUP' THEN 1 END)) // (2 * count(CASE WHEN stage = 'PICKUP' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_pickup,
       CAST(((2 * sum(CASE WHEN stage = 'DOORSTEP' THEN cents END) + count(CASE WHEN stage = 'DOORSTEP' THEN 1 END)) // (2 * count(CASE WHEN stage = 'DOORSTEP' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_arrive_at_doorstep,
       CAST(((2 * sum(CASE WHEN stage = 'DELIVER' THEN cents END) + count(CASE WHEN stage = 'DELIVER' THEN 1 END)) // (2 * count(CASE WHEN stage = 'DELIVER' THEN 1 END))) / 100.0 AS DECIMAL(10,2)) AS time_to_deliver
FROM j GROUP BY pin_code, partner_id, month(ts), year(ts)
