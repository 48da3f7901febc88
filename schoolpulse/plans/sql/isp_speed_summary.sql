WITH school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
fact AS ({{_measurement_data}})
SELECT iso3_code, isp_name, count(DISTINCT id) AS tests, count(DISTINCT school_id_global) AS schools,
       avg(download_mbps) AS avg_download_mbps, avg(upload_mbps) AS avg_upload_mbps, avg(latency_ms) AS avg_latency_ms
FROM fact WHERE isp_name IS NOT NULL AND iso3_code IS NOT NULL
GROUP BY iso3_code, isp_name
