SELECT order_id, CAST(step AS INTEGER) AS step, requestor_id, partner_id, pin_code, status, ts FROM seq WHERE ts IS NOT NULL
