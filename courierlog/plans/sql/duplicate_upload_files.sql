-- standalone: uploads whose lines repeat an earlier upload exactly.
WITH c AS (
  SELECT upload_id, count(*) AS n, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM upload_lines GROUP BY 1
), j AS (SELECT c.*, f.received_at FROM c JOIN upload_files f USING (upload_id))
, o AS (SELECT *, first_value(upload_id) OVER (PARTITION BY n, body ORDER BY received_at, upload_id) AS orig FROM j)
SELECT upload_id, orig AS original_upload_id, CAST(n AS BIGINT) AS n_lines FROM o WHERE upload_id <> orig
