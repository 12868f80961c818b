-- standalone: order ids under two or more requestor values.
SELECT order_id, CAST(count(DISTINCT requestor_id) AS BIGINT) AS n_requestors,
       list_sort(list(DISTINCT requestor_id) FILTER (WHERE requestor_id IS NOT NULL)) AS requestors,
       bool_or(requestor_id IS NULL) AS has_null
FROM status_events WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT requestor_id) >= 2
