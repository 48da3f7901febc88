WITH {{_fact_ctes}},
r AS (SELECT school_id_global AS s, date AS d, sum(count) AS router_samples, avg(speed_download_mean) AS router_download_mean,
             max(speed_download_max) AS router_download_max, avg(speed_upload_mean) AS router_upload_mean, max(speed_upload_max) AS router_upload_max,
             sum(inbound_traffic_sum) / 1024 AS inbound_kb, sum(outbound_traffic_sum) / 1024 AS outbound_kb
      FROM (SELECT DISTINCT * FROM qos_daily WHERE country = 'MNG' AND school_id_global IS NOT NULL) GROUP BY 1, 2),
a AS (SELECT school_id_global AS s, date AS d, count(DISTINCT id) AS tests, count(DISTINCT device_id) AS devices, avg(download_mbps) AS download_mean,
             avg(upload_mbps) AS upload_mean, avg(latency_ms) AS latency_mean, max(isp_name) AS isp, max(detected_server) AS server, max(app_version) AS app_version
      FROM fact WHERE iso3_code = 'MNG' GROUP BY 1, 2)
SELECT coalesce(r.s, a.s) AS school_id_global, coalesce(r.d, a.d) AS date,
       CASE WHEN r.s IS NULL THEN 'app' WHEN a.s IS NULL THEN 'router' ELSE 'both' END AS source, r.* EXCLUDE (s, d), a.* EXCLUDE (s, d),
       m.school_id_govt, m.school_name, m.admin1, m.admin2, m.connectivity, m.connectivity_type_govt, m.education_level, m.electricity_availability,
       m.fiber_node_distance
FROM r FULL JOIN a ON a.s = r.s AND a.d = r.d LEFT JOIN school_master m ON m.school_id_global = coalesce(r.s, a.s)
