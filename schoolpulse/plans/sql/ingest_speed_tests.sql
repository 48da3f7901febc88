SELECT id, global_school_id, school_id, timezone('UTC', created_at) AS created_at, source, download, upload, latency,
       data_downloaded, data_uploaded, data_usage, results, client_info, server_info, wifi_connections, app_version,
       notes, browser_id, device_hardware_id, installed_path, windows_username,
       CAST(timezone('UTC', created_at) AS DATE) AS date
FROM speed_tests
WHERE source IN ('DesktopApp', 'MLab') AND (global_school_id IS NOT NULL OR trim(school_id) <> '')
QUALIFY row_number() OVER (PARTITION BY id) = 1
