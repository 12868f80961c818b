-- standalone: rows whose PIN is NULL or not a listed area.
SELECT requestor_id, order_id, partner_id, pin_code, status, ts,
       CASE WHEN pin_code IS NULL THEN 'null_pin' ELSE 'unlisted_pin' END AS reason
FROM status_events
WHERE pin_code IS NULL OR pin_code NOT IN (SELECT pin_code FROM pin_areas WHERE pin_code IS NOT NULL)
