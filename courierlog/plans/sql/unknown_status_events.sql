-- Rows whose status is NULL or matches no listed status.
SELECT requestor_id, order_id, partner_id, pin_code, status, ts,
       CASE WHEN status IS NULL THEN 'null_status' ELSE 'unknown_status' END AS reason
FROM ev WHERE canon IS NULL
