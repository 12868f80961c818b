-- Orders open at each start, counted pair by pair within a postal area.
, fin AS (SELECT s.order_id, min(s.ts) AS e FROM seq s JOIN anc USING (order_id)
          WHERE s.ts IS NOT NULL AND s.step > anc.a_step AND s.canon IN (SELECT status FROM status_codes WHERE is_terminal)
          GROUP BY s.order_id)
, lst AS (SELECT order_id, max(ts) AS e FROM seq GROUP BY order_id)
, o AS (SELECT ms.order_id, a_pin, pending_ts AS s, coalesce(fin.e, lst.e) AS e
        FROM ms LEFT JOIN fin USING (order_id) JOIN lst USING (order_id)
        WHERE coalesce(fin.e, lst.e) <= pending_ts + INTERVAL 24 HOUR)
, at_start AS (SELECT x.order_id, x.a_pin, x.s, count(*) AS n
               FROM o x JOIN o y ON coalesce(y.a_pin, -1) = coalesce(x.a_pin, -1) AND y.s <= x.s AND (y.e > x.s OR y.s = x.s)
               GROUP BY x.order_id, x.a_pin, x.s)
SELECT a_pin AS pin_code, CAST(s AS DATE) AS order_date, count(*) AS n_orders, max(n) AS peak_orders,
       arg_min(s, (-n, s)) AS peak_at
FROM at_start GROUP BY a_pin, CAST(s AS DATE)
