WITH e AS (SELECT id, country_id AS c, CAST(timezone('UTC', rt_registration_date) AS DATE) AS since FROM map_schools
           WHERE deleted IS NULL AND rt_registered AND rt_registration_date IS NOT NULL),
r AS (SELECT DISTINCT school_id, CAST(timezone('UTC', created) AS DATE) AS d FROM daily_status),
k AS (SELECT c, CAST(unnest(generate_series(min(since), DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS date FROM e GROUP BY c),
s AS (SELECT k.c, k.date, e.id FROM k JOIN e ON e.c = k.c AND e.since <= k.date),
h AS (SELECT DISTINCT school_id, d + CAST(n AS INTEGER) AS d FROM r, range(31) t(n))
SELECT s.c AS country_id, s.date, count(*) AS enrolled, count(r.d) AS reporting, count(*) - count(h.d) AS silent, count(r.d) * 100.0 / count(*) AS pct_reporting
FROM s LEFT JOIN r ON r.school_id = s.id AND r.d = s.date LEFT JOIN h ON h.school_id = s.id AND h.d = s.date
GROUP BY 1, 2
