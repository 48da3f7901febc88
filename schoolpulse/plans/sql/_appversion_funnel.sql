WITH {{_lookup_and_app}},
t AS (SELECT *,
        CASE WHEN regexp_full_match(split_part(app_version, '.', 1), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 1) AS INTEGER) END AS ma,
        CASE WHEN regexp_full_match(split_part(app_version, '.', 3), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 3) AS INTEGER) END AS pa
      FROM app WHERE school_id_global IS NOT NULL AND device_id IS NOT NULL),
v AS (SELECT school_id_global, device_id, app_version, any_value(ma) AS ma, any_value(pa) AS pa,
             min(created_at) AS first_at FROM t GROUP BY ALL),
d AS (SELECT school_id_global, device_id, min(created_at) AS first_measurement_at, max(created_at) AS last_measurement_at,
             arg_min_null(app_version, (created_at, id)) AS initial_version FROM t GROUP BY 1, 2),
c AS (SELECT school_id_global, device_id, app_version AS current_version, first_at AS current_version_first_at FROM v
      QUALIFY row_number() OVER (PARTITION BY school_id_global, device_id
                                 ORDER BY ma DESC NULLS LAST, pa DESC NULLS LAST, first_at) = 1),
r AS (SELECT DISTINCT global_school_id, user_id, TRY_CAST(substr(created, 1, 10) AS DATE) AS registration_date
      FROM registrations)
SELECT d.school_id_global, d.device_id, r.registration_date, d.first_measurement_at, d.last_measurement_at,
       d.initial_version, c.current_version, c.current_version_first_at,
       coalesce(nullif(d.initial_version, ''), 'null') || ' (initial)' AS initial_label,
       coalesce(nullif(c.current_version, ''), 'null') || ' (current)' AS current_label
FROM d JOIN c USING (school_id_global, device_id)
JOIN r ON r.global_school_id = d.school_id_global AND r.user_id = d.device_id
