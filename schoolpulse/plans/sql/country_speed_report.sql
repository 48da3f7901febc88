WITH {{_fact_ctes}},
ok AS ({{_passing_tests}}),
v AS (SELECT f.*, CAST(date_trunc('month', f.date) AS DATE) AS month FROM fact f WHERE f.school_id_global IS NOT NULL AND f.id IN (SELECT id FROM ok)),
s AS (SELECT iso3_code, school_id_global, month, median(download_mbps) AS d, median(upload_mbps) AS u, median(latency_ms) AS l FROM v GROUP BY ALL),
c AS (SELECT iso3_code, month, count(*) AS schools, median(d) AS download_median, median(u) AS upload_median, median(l) AS latency_median FROM s GROUP BY ALL),
t AS (SELECT iso3_code, month, count(DISTINCT id) AS tests FROM v GROUP BY ALL)
SELECT c.*, t.tests FROM c JOIN t ON t.iso3_code IS NOT DISTINCT FROM c.iso3_code AND t.month = c.month
