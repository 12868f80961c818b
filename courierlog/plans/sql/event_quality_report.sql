-- Defect counts per month of ts.
, k AS (SELECT requestor_id, order_id, partner_id, pin_code, status, ts, canon, count(*) AS k FROM ev GROUP BY ALL)
SELECT year(ts) AS year, month(ts) AS month,
       CAST(sum(k) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN order_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_order_id,
       CAST(sum(CASE WHEN requestor_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_requestor,
       CAST(sum(CASE WHEN requestor_id IS NOT NULL AND trim(requestor_id, ' ') = '' THEN k ELSE 0 END) AS BIGINT) AS blank_requestor,
       CAST(sum(CASE WHEN partner_id IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_partner,
       CAST(sum(CASE WHEN partner_id = '' THEN k ELSE 0 END) AS BIGINT) AS empty_partner,
       CAST(sum(CASE WHEN partner_id <> '' AND trim(partner_id, ' ') = '' THEN k ELSE 0 END) AS BIGINT) AS space_partner,
       CAST(sum(CASE WHEN pin_code IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_pin,
       CAST(sum(CASE WHEN pin_code IS NOT NULL AND pin_code NOT IN (SELECT pin_code FROM pin_areas) THEN k ELSE 0 END) AS BIGINT)
         AS unlisted_pin,
       CAST(sum(CASE WHEN status IS NULL THEN k ELSE 0 END) AS BIGINT) AS null_status,
       CAST(sum(CASE WHEN status IS NOT NULL AND canon IS NULL THEN k ELSE 0 END) AS BIGINT) AS unknown_status,
       CAST(sum(CASE WHEN canon IS NOT NULL AND canon <> status THEN k ELSE 0 END) AS BIGINT) AS noncanonical_status,
       CAST(sum(k - 1) AS BIGINT) AS repeated
FROM k GROUP BY 1, 2
