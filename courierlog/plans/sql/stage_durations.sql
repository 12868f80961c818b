SELECT order_id, pin_code, partner_id, month, year, stage, CAST(cents / 100.0 AS DECIMAL(10,2)) AS minutes FROM stc
