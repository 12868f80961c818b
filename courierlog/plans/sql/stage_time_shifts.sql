-- Every date is tried as a split: squared differences around the means of both sides.
, d AS (SELECT stc.pin_code, stage, CAST(ms.pending_ts AS DATE) AS day, CAST(cents AS DOUBLE) AS m FROM stc JOIN ms USING (order_id) WHERE cents <= 144000)
, g AS (SELECT pin_code, stage, count(*) AS n, var_pop(m) AS spread FROM d GROUP BY pin_code, stage HAVING count(*) >= 60)
, s AS (SELECT DISTINCT pin_code, stage, day FROM d)
, t AS (SELECT s.pin_code, s.stage, s.day, count(*) FILTER (d.day < s.day) AS n1, count(*) FILTER (d.day >= s.day) AS n2,
               sum(m) FILTER (d.day < s.day) AS s1, sum(m) FILTER (d.day >= s.day) AS s2,
               var_pop(m) FILTER (d.day < s.day) AS v1, var_pop(m) FILTER (d.day >= s.day) AS v2
        FROM s JOIN g ON g.pin_code IS NOT DISTINCT FROM s.pin_code AND g.stage = s.stage
        JOIN d ON d.pin_code IS NOT DISTINCT FROM s.pin_code AND d.stage = s.stage GROUP BY s.pin_code, s.stage, s.day)
, r AS (SELECT t.*, g.n * g.spread AS around, n1 * v1 + n2 * v2 AS within, row_number() OVER (
          PARTITION BY t.pin_code, t.stage ORDER BY round(n1 * v1 + n2 * v2, 1), day) AS k
        FROM t JOIN g ON g.pin_code IS NOT DISTINCT FROM t.pin_code AND g.stage = t.stage WHERE n1 >= 30 AND n2 >= 30)
SELECT pin_code, stage, day AS shift_date, n1 AS n_before, n2 AS n_after, s1 / (100.0 * n1) AS mean_before, s2 / (100.0 * n2) AS mean_after,
       CASE WHEN around > 0 THEN 1 - within / around ELSE 0 END AS explained FROM r WHERE k = 1
