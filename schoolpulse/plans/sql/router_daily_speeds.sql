SELECT device_id, date, max(school_id_global) AS school_id_global, max(school_id_govt) AS school_id_govt,
       count(*) AS samples, count(speed_download) AS measured, min(speed_download) AS min_download,
       avg(speed_download) AS avg_download, max(speed_download) AS max_download
FROM (SELECT DISTINCT * FROM router_samples)
GROUP BY device_id, date
