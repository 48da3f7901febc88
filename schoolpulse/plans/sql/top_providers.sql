WITH {{_fact_ctes}},
st AS (SELECT * FROM fact WHERE is_weekday AND local_hour BETWEEN 8 AND 16 AND school_id_global IS NOT NULL),
v AS (SELECT school_id_global, 'isp' AS kind, isp_name AS value FROM st
      UNION ALL SELECT school_id_global, 'asn', isp_asn FROM st
      UNION ALL SELECT school_id_global, 'server', detected_server FROM st),
c AS (SELECT school_id_global, kind, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY school_id_global, kind ORDER BY n DESC, value) AS rk FROM c),
s AS (SELECT DISTINCT school_id_global FROM st)
SELECT s.school_id_global,
       coalesce((SELECT map_from_entries(list((value, n) ORDER BY rk)) FROM r
                 WHERE r.school_id_global = s.school_id_global AND kind = 'isp' AND rk <= 5), MAP {}) AS top_isps,
       coalesce((SELECT map_from_entries(list((value, n) ORDER BY rk)) FROM r
                 WHERE r.school_id_global = s.school_id_global AND kind = 'asn' AND rk <= 5), MAP {}) AS top_asns,
       coalesce((SELECT map_from_entries(list((value, n) ORDER BY rk)) FROM r
                 WHERE r.school_id_global = s.school_id_global AND kind = 'server' AND rk <= 5), MAP {}) AS top_servers,
       (SELECT value FROM r WHERE r.school_id_global = s.school_id_global AND kind = 'isp' AND rk = 1) AS primary_isp,
       (SELECT value FROM r WHERE r.school_id_global = s.school_id_global AND kind = 'isp' AND rk = 2) AS secondary_isp
FROM s
