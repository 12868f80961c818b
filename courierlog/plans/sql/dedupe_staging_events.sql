-- standalone: distinct log rows, NULL equal to NULL.
SELECT DISTINCT requestor_id, order_id, partner_id, pin_code, status, ts FROM status_events
