SELECT order_id, pending_ts, accepted_ts, accepted_partner, picked_up_ts, picked_up_partner,
       doorstep_ts, doorstep_partner, delivered_ts, delivered_partner
FROM ms
