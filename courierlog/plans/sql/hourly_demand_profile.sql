-- Anchored orders per anchor PIN, ISO weekday and hour, with the PIN's share.
, g AS (SELECT a_pin AS pin_code, isodow(pending_ts) AS d, hour(pending_ts) AS h, count(*) AS n FROM ms GROUP BY ALL)
SELECT pin_code, CAST(d AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour, CAST(n AS BIGINT) AS n_orders,
       n / sum(n) OVER (PARTITION BY pin_code) AS share
FROM g
