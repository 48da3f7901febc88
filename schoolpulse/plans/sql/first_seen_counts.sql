WITH {{_lookup_and_app}},
ft AS (SELECT l.iso3_code, CAST(timezone('UTC', min(a.created_at)::TIMESTAMPTZ) AS DATE) AS date
       FROM app a JOIN school_lookup l ON l.school_id_global = a.school_id_global
       GROUP BY a.school_id_global, l.iso3_code),
fp AS (SELECT l.iso3_code, CAST(timezone('UTC', min(p."timestamp")) AS DATE) AS date
       FROM pings p JOIN school_lookup l ON l.school_id_global = p.global_school_id
       GROUP BY p.global_school_id, l.iso3_code)
SELECT iso3_code, date, sum(t) AS new_testing, sum(p) AS new_pinging
FROM (SELECT iso3_code, date, 1 AS t, 0 AS p FROM ft UNION ALL SELECT iso3_code, date, 0, 1 FROM fp)
GROUP BY iso3_code, date
