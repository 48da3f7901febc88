WITH school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
fact AS ({{_measurement_data}}),
g AS (SELECT iso3_code, detected_server, count(DISTINCT id) AS tests, count(DISTINCT school_id_global) AS schools,
             avg(latency_ms) AS avg_latency_ms FROM fact GROUP BY iso3_code, detected_server),
t AS (SELECT iso3_code, count(DISTINCT id) AS total FROM fact GROUP BY iso3_code)
SELECT g.iso3_code, g.detected_server, g.tests, g.schools, g.avg_latency_ms,
       CAST(round(CAST(g.tests * 100.0 / t.total AS DECIMAL(38, 9)), 2) AS DOUBLE) AS share_pct
FROM g JOIN t ON g.iso3_code IS NOT DISTINCT FROM t.iso3_code
