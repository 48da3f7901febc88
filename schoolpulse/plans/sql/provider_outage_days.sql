WITH raw AS (SELECT * REPLACE (trim(school_id_govt) AS school_id_govt) FROM (SELECT DISTINCT * FROM qos_reports)),
s AS (SELECT country, school_id_govt, max(school_id_global) AS school_id_global FROM raw GROUP BY ALL),
d AS (SELECT country, school_id_govt, provider, date, count(*) AS reports, CAST(sum(coalesce("count", 0)) AS BIGINT) AS samples,
             max(speed_download_mean) AS download FROM raw GROUP BY ALL),
t AS (SELECT global_school_id, CAST(created_at AS DATE) AS date, count(DISTINCT id) AS app_tests, avg(download) / 1000 AS app_download_mbps
      FROM (SELECT DISTINCT id, global_school_id, created_at, download FROM speed_tests WHERE source = 'DesktopApp') GROUP BY ALL)
SELECT d.country, d.school_id_govt, provider, d.date, s.school_id_global, reports, samples,
       CASE WHEN samples = 0 THEN 'no samples' ELSE 'no download' END AS reason, app_tests, app_download_mbps
FROM d JOIN s USING (country, school_id_govt) JOIN t ON t.global_school_id = s.school_id_global AND t.date = d.date
WHERE samples = 0 OR download = 0
