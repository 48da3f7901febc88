WITH r AS (
  SELECT country, trim(school_id_govt) AS school_id_govt, date, provider, avg(speed_download_mean) AS download_mean
  FROM (SELECT DISTINCT * FROM qos_daily) GROUP BY 1, 2, 3, 4
)
SELECT country, school_id_govt, provider, count(download_mean) AS days, avg(download_mean) AS mean_download,
       CASE WHEN count(download_mean) >= 2 THEN stddev_samp(download_mean) END AS stddev_download,
       min(download_mean) AS min_download, max(download_mean) AS max_download
FROM r GROUP BY country, school_id_govt, provider
