-- uploads: latest row per order in event order over the log and the good upload rows.
, allrows AS (
  SELECT requestor_id, order_id, partner_id, pin_code, status, ts FROM status_events
  UNION ALL SELECT requestor_id, order_id, partner_id, pin_code, status, ts FROM good
), e AS (
  SELECT a.*, c.cs AS canon, coalesce(c.code_rank, -1) AS rnk
  FROM allrows a LEFT JOIN codes c ON lower(strip_accents(a.status)) = lower(strip_accents(c.cs))
  WHERE a.order_id IS NOT NULL AND a.ts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, rnk DESC NULLS LAST, partner_id DESC NULLS LAST,
                               pin_code DESC NULLS LAST, requestor_id DESC NULLS LAST, status DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY order_id) AS n
  FROM e
)
SELECT order_id, coalesce(canon, status) AS status, ts AS status_ts, partner_id, pin_code, requestor_id,
       CAST(n AS BIGINT) AS n_events
FROM r WHERE rn = 1
