WITH school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
fact AS ({{_measurement_data}})
SELECT school_id_global, date, count(DISTINCT id) AS tests,
       count(DISTINCT id) FILTER (WHERE source_type = 'app') AS app_tests,
       count(DISTINCT id) FILTER (WHERE source_type = 'Mlab') AS mlab_tests,
       avg(download_mbps) AS avg_download_mbps, avg(upload_mbps) AS avg_upload_mbps,
       avg(latency_ms) AS avg_latency_ms, max(download_mbps) AS max_download_mbps,
       count(DISTINCT device_id) AS devices
FROM fact WHERE school_id_global IS NOT NULL
GROUP BY school_id_global, date
