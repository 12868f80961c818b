WITH codes AS (
  SELECT status AS cs, status_rank AS code_rank FROM status_codes
), b AS (
  SELECT upload_id, line_no, line, CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS t FROM upload_lines WHERE line_no <> 1
), f AS (
  SELECT *, list_transform(string_split(array_to_string(list_transform(string_split(t, '"'),
           lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(31)) ELSE s END), '"'), ','), lambda y:
           list_transform([replace(y, chr(31), ',')], lambda x:
           CASE WHEN x = '\N' THEN NULL
                WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN
                  CASE WHEN replace(x[2:-2], '""', '"') = '\N' THEN NULL ELSE replace(x[2:-2], '""', '"') END
                WHEN x = 'NULL' THEN NULL
                ELSE x END)[1]) AS v
  FROM b
), g AS (
  SELECT upload_id, line_no, line, t, len(v) AS n, v[1] AS requestor_id, v[2] AS order_id, v[3] AS partner_id,
         v[4] AS pin_text, v[5] AS status_text, v[6] AS ts_text
  FROM f
), h AS (
  SELECT *,
         CASE WHEN regexp_full_match(pin_text, '[+-]?[0-9]+') THEN TRY_CAST(pin_text AS INTEGER) END AS pin_code,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_STRPTIME(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM g
), parsed AS (
  SELECT h.upload_id, h.line_no, h.line, h.requestor_id, h.order_id, h.partner_id, h.pin_code,
         coalesce(c.cs, h.status_text) AS status, h.ts,
         CASE WHEN trim(h.t, ' ') = '' THEN 'blank_line'
              WHEN h.n <> 6 THEN 'wrong_field_count'
              WHEN h.pin_text IS NOT NULL AND h.pin_text <> '' AND h.pin_code IS NULL THEN 'bad_pin_code'
              WHEN h.ts_text IS NOT NULL AND h.ts_text <> '' AND h.ts IS NULL THEN 'bad_ts'
         END AS reason
  FROM h LEFT JOIN codes c ON lower(strip_accents(h.status_text)) = lower(strip_accents(c.cs))
), good AS (
  SELECT upload_id, line_no, requestor_id, order_id, partner_id, pin_code, status, ts FROM parsed WHERE reason IS NULL
)
