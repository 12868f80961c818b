-- Raw status spellings with their canonical status and row counts.
SELECT status AS raw_status, canon AS canonical_status, coalesce(status = canon, false) AS is_exact,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ev GROUP BY 1, 2, 3
