-- Top three partners per PIN and month by credited deliveries.
, g AS (
  SELECT pin_code, month, year, partner_id, count(*) AS n, (2 * sum(cents) + count(*)) // (2 * count(*)) AS mc
  FROM stc WHERE stage = 'DELIVER' AND trim(partner_id, ' ') <> '' GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY pin_code, month, year ORDER BY n DESC, mc ASC, partner_id ASC) AS rk FROM g)
SELECT pin_code, month, year, CAST(rk AS INTEGER) AS rank, partner_id, CAST(n AS BIGINT) AS n_delivered,
       CAST(mc / 100.0 AS DECIMAL(10,2)) AS mean_deliver_minutes
FROM r WHERE rk <= 3
