WITH d AS (
  SELECT country, trim(school_id_govt) AS g, date, avg(speed_download_mean) AS speed
  FROM (SELECT DISTINCT * FROM qos_daily) GROUP BY 1, 2, 3
), s AS (
  SELECT d.country, d.date,
         CASE WHEN d.speed >= coalesce(m.download_speed_benchmark, 50) THEN '1 - good'
              WHEN d.speed < coalesce(m.download_speed_benchmark, 50) AND d.speed > 1 THEN '2 - moderate'
              WHEN d.speed < 1 THEN '3 - bad' ELSE 'unknown' END AS status
  FROM d LEFT JOIN school_master m ON m.country = d.country AND trim(m.school_id_govt) = d.g
)
SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS school_days,
       count(*) FILTER (WHERE status = '1 - good') AS good_days,
       count(*) FILTER (WHERE status = '2 - moderate') AS moderate_days,
       count(*) FILTER (WHERE status = '3 - bad') AS bad_days,
       count(*) FILTER (WHERE status = 'unknown') AS unknown_days,
       CAST(round(CAST(count(*) FILTER (WHERE status = '1 - good') * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_good
FROM s GROUP BY 1, 2
