WITH school_lookup AS ({{_school_lookup}})
SELECT l.iso3_code, CAST(date_trunc('month', timezone('UTC', p."timestamp")) AS DATE) AS month,
       lower(regexp_replace(split_part(regexp_replace(p.error_message, '^\s+|\s+$', '', 'g'), chr(10), 1),
                            '^\s+|\s+$', '', 'g')) AS error,
       count(*) AS failures, count(DISTINCT p.browser_id) AS devices
FROM ({{_pings_dedup}}) p LEFT JOIN school_lookup l ON l.school_id_global = p.global_school_id
WHERE p.is_connected = false
GROUP BY ALL
