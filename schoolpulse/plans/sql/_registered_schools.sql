-- One row per master school; expects school_lookup, app, mlab and fact CTEs.
SELECT m.school_id_global, m.country,
       coalesce(r.devices_registered, 0) AS devices_registered, coalesce(r.devices_logged_in, 0) AS devices_logged_in,
       CASE WHEN coalesce(r.devices_registered, 0) > 0 THEN 'Yes' ELSE 'No' END AS is_registered,
       a.last_measurement_at, a.first_measurement_local, coalesce(a.num_devices, 0) AS num_devices,
       coalesce(a.num_tests, 0) AS num_tests, v.highest_version,
       CAST(trunc(epoch(TIMESTAMP '2025-07-01 00:00:00' - a.last_measurement_at) / 86400) AS BIGINT) AS days_since_last,
       CASE WHEN a.last_measurement_at IS NULL THEN 'Unknown'
            WHEN trunc(epoch(TIMESTAMP '2025-07-01 00:00:00' - a.last_measurement_at) / 86400) <= 21 THEN 'live'
            WHEN trunc(epoch(TIMESTAMP '2025-07-01 00:00:00' - a.last_measurement_at) / 86400) <= 30 THEN 'at-risk'
            ELSE 'drop-off' END AS install_status
FROM school_master m
LEFT JOIN (SELECT global_school_id, count(DISTINCT user_id) AS devices_registered,
                  count(DISTINCT CASE WHEN coalesce(is_active, true) THEN id END) AS devices_logged_in
           FROM registrations GROUP BY 1) r ON r.global_school_id = m.school_id_global
LEFT JOIN (SELECT school_id_global, max(created_at) AS last_measurement_at, min(local_ts) AS first_measurement_local,
                  count(DISTINCT device_id) AS num_devices, count(DISTINCT id) AS num_tests
           FROM fact WHERE is_weekday AND local_hour BETWEEN 8 AND 16 AND school_id_global IS NOT NULL
           GROUP BY 1) a ON a.school_id_global = m.school_id_global
LEFT JOIN (SELECT school_id_global, app_version AS highest_version
           FROM (SELECT school_id_global, app_version,
                   CASE WHEN regexp_full_match(split_part(app_version, '.', 1), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 1) AS INTEGER) END AS ma,
                   CASE WHEN regexp_full_match(split_part(app_version, '.', 2), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 2) AS INTEGER) END AS mi,
                   CASE WHEN regexp_full_match(split_part(app_version, '.', 3), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 3) AS INTEGER) END AS pa
                 FROM fact WHERE source_type = 'app' AND school_id_global IS NOT NULL AND app_version IS NOT NULL)
           QUALIFY row_number() OVER (PARTITION BY school_id_global
                   ORDER BY ma DESC NULLS LAST, mi DESC NULLS LAST, pa DESC NULLS LAST, app_version DESC) = 1
          ) v ON v.school_id_global = m.school_id_global
