-- Delivered stage rows over 45 minutes per PIN and month.
SELECT pin_code, month, year, CAST(count(*) AS BIGINT) AS n_delivered,
       CAST(count(CASE WHEN cents > 4500 THEN 1 END) AS BIGINT) AS n_breaches,
       CAST(((2 * count(CASE WHEN cents > 4500 THEN 1 END) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2))
         AS breach_rate,
       CAST(max(cents) / 100.0 AS DECIMAL(10,2)) AS max_minutes
FROM stc WHERE stage = 'DELIVER' GROUP BY 1, 2, 3
