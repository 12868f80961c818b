-- standalone: every pair of partners that share an order, by the edits between their ids.
WITH u AS (
  SELECT DISTINCT * FROM status_events WHERE order_id IS NOT NULL AND trim(partner_id, ' ') <> ''
), p AS (
  SELECT partner_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders FROM u GROUP BY partner_id
), o AS (
  SELECT DISTINCT order_id, partner_id FROM u
), pairs AS (
  SELECT a.partner_id AS x, b.partner_id AS y, count(*) AS shared FROM o a JOIN o b ON a.order_id = b.order_id AND a.partner_id <> b.partner_id GROUP BY ALL
), near AS (
  SELECT x, y, damerau_levenshtein(translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                   translate(y, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS edits, px.n_rows, px.n_orders, py.n_rows AS y_rows
  FROM pairs JOIN p px ON px.partner_id = x JOIN p py ON py.partner_id = y WHERE shared = px.n_orders AND py.n_rows > px.n_rows
)
SELECT x AS partner_id, y AS likely_id, edits, n_rows, n_orders FROM near WHERE edits <= 1
QUALIFY row_number() OVER (PARTITION BY x ORDER BY edits, y_rows DESC, y) = 1
