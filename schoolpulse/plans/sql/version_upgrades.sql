WITH t AS (SELECT * FROM speed_tests WHERE source = 'DesktopApp' AND browser_id IS NOT NULL AND app_version IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id) = 1),
v AS (SELECT global_school_id, browser_id, app_version, min(created_at) AS f, max(created_at) AS l,
             count(*) AS tests,
             CASE WHEN regexp_full_match(split_part(app_version, '.', 1), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 1) AS INTEGER) END AS ma,
             CASE WHEN regexp_full_match(split_part(app_version, '.', 3), '[0-9]+') THEN TRY_CAST(split_part(app_version, '.', 3) AS INTEGER) END AS pa
      FROM t GROUP BY global_school_id, browser_id, app_version)
SELECT global_school_id, browser_id, app_version, timezone('UTC', f) AS first_used_at, timezone('UTC', l) AS last_used_at,
       tests, CAST(rank() OVER (PARTITION BY global_school_id, browser_id ORDER BY f) AS INTEGER) AS step,
       row_number() OVER (PARTITION BY global_school_id, browser_id
                          ORDER BY ma DESC NULLS LAST, pa DESC NULLS LAST, f, app_version) = 1 AS is_highest
FROM v
