-- Anchored orders per PIN and month with area names and share of the month.
, g AS (SELECT a_pin AS pin_code, month(pending_ts) AS month, year(pending_ts) AS year, count(*) AS n FROM ms GROUP BY 1, 2, 3)
SELECT g.pin_code, g.month, g.year, p.locality, p.city, CAST(g.n AS BIGINT) AS n_orders,
       g.n / sum(g.n) OVER (PARTITION BY g.year, g.month) AS share_of_month
FROM g LEFT JOIN pin_areas p ON p.pin_code = g.pin_code
