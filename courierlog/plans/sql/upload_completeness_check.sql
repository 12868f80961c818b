-- standalone: declared against received lines per upload.
SELECT f.upload_id, f.file_name, f.declared_lines, CAST(coalesce(l.n, 0) AS BIGINT) AS received_lines,
       CASE WHEN f.declared_lines IS NULL THEN 'undeclared'
            WHEN coalesce(l.n, 0) = f.declared_lines THEN 'complete'
            WHEN coalesce(l.n, 0) < f.declared_lines THEN 'short' ELSE 'long' END AS status
FROM upload_files f LEFT JOIN (SELECT upload_id, count(*) AS n FROM upload_lines GROUP BY 1) l USING (upload_id)
