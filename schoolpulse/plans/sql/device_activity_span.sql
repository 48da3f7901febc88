SELECT browser_id, timezone('UTC', min(created_at)) AS first_test_at, timezone('UTC', max(created_at)) AS last_test_at,
       count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS active_days,
       count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) = 1 AS is_one_shot,
       count(DISTINCT id) AS tests, count(DISTINCT global_school_id) AS schools,
       count(DISTINCT device_hardware_id) AS hardware_ids
FROM speed_tests WHERE source = 'DesktopApp' AND browser_id IS NOT NULL
GROUP BY browser_id
