SELECT r.global_school_id, r.user_id, timezone('UTC', min(r.created_at)) AS first_registered_at,
       count(DISTINCT r.id) AS registrations
FROM registrations r
WHERE NOT EXISTS (SELECT 1 FROM speed_tests t WHERE t.global_school_id = r.global_school_id AND t.browser_id = r.user_id)
  AND NOT EXISTS (SELECT 1 FROM pings p WHERE p.global_school_id = r.global_school_id AND p.browser_id = r.user_id)
GROUP BY r.global_school_id, r.user_id
