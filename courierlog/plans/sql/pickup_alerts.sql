-- Accepted rows whose wait did not end within 30 minutes.
, a AS (SELECT order_id, partner_id, ts, min(pin_code) AS pin_code FROM ev
        WHERE canon = 'Accepted' AND order_id IS NOT NULL AND ts IS NOT NULL GROUP BY order_id, partner_id, ts)
, e AS (SELECT order_id, ts FROM ev WHERE canon IN (SELECT status FROM status_codes WHERE is_terminal OR status IN ('PickedUp', 'Dropped')))
, w AS (SELECT a.order_id, a.partner_id, a.ts AS accepted_ts, a.ts + INTERVAL 30 MINUTE AS due_at, min(e.ts) AS ended_at, any_value(a.pin_code) AS pin_code
        FROM a LEFT JOIN e ON e.order_id = a.order_id AND e.ts >= a.ts GROUP BY a.order_id, a.partner_id, a.ts)
SELECT * FROM w WHERE due_at <= (SELECT max(ts) FROM status_events) AND (ended_at IS NULL OR ended_at > due_at)
