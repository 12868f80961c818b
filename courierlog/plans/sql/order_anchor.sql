SELECT order_id, pending_ts, a_pin AS pin_code, month(pending_ts) AS month, year(pending_ts) AS year,
       a_req AS requestor_id, a_partner AS partner_id
FROM ms
