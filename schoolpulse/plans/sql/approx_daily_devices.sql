WITH school_lookup AS ({{_school_lookup}})
SELECT l.iso3_code, CAST(timezone('UTC', p."timestamp") AS DATE) AS date,
       count(DISTINCT p.browser_id) AS devices, count(*) AS pings
FROM ({{_pings_dedup}}) p LEFT JOIN school_lookup l ON l.school_id_global = p.global_school_id
GROUP BY ALL
