-- The twenty most common order paths.
, p AS (SELECT order_id, list(coalesce(canon, status) ORDER BY step) AS path FROM seq WHERE ts IS NOT NULL GROUP BY 1)
, g AS (SELECT path, count(*) AS n, array_to_string(list_transform(path, lambda x: coalesce(x, '')), '>') AS tie FROM p GROUP BY path)
, r AS (SELECT *, row_number() OVER (ORDER BY n DESC, tie ASC) AS rk, sum(n) OVER () AS total FROM g)
SELECT CAST(rk AS INTEGER) AS rank, path, CAST(n AS BIGINT) AS n_orders, n / total AS share FROM r WHERE rk <= 20
