-- standalone: rows per input table.
SELECT 'status_events' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM status_events
UNION ALL SELECT 'upload_files', CAST(count(*) AS BIGINT) FROM upload_files
UNION ALL SELECT 'upload_lines', CAST(count(*) AS BIGINT) FROM upload_lines
UNION ALL SELECT 'status_codes', CAST(count(*) AS BIGINT) FROM status_codes
UNION ALL SELECT 'pin_areas', CAST(count(*) AS BIGINT) FROM pin_areas
