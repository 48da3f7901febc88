-- Both sources with admin areas and the ISP name without a leading AS<digits> token;
-- expects school_lookup, app and mlab CTEs.
SELECT b.id, b.school_id_global, b.school_id_govt, b.iso3_code, m.admin1, m.admin2, b.date, b.created_at,
       b.local_ts, b.local_hour, b.is_weekday, b.time_window, b.download_mbps, b.upload_mbps, b.latency_ms,
       regexp_replace(b.detected_isp_raw, '^AS[0-9]+ ', '') AS isp_name,
       b.detected_isp_asn AS isp_asn, b.server_location AS detected_server, b.app_version, b.notes,
       b.device_id, b.device_hardware_id, b.source_type
FROM (SELECT * FROM app UNION ALL BY NAME SELECT * FROM mlab) b
LEFT JOIN school_master m ON m.school_id_global = b.school_id_global
