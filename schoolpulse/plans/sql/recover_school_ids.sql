WITH o AS (SELECT DISTINCT 'ping' AS kind, id, browser_id AS device_id, "timestamp" AS t FROM pings WHERE global_school_id IS NULL
           UNION ALL SELECT DISTINCT 'test', id, browser_id, created_at FROM speed_tests WHERE global_school_id IS NULL AND source = 'DesktopApp')
SELECT o.kind, o.id, o.device_id, timezone('UTC', o.t) AS happened_at, r.id AS registration_id, r.global_school_id AS school_id_global
FROM o LEFT JOIN (SELECT DISTINCT id, user_id, created_at, global_school_id FROM registrations) r ON r.user_id = o.device_id AND r.created_at <= o.t
QUALIFY row_number() OVER (PARTITION BY o.kind, o.id ORDER BY r.created_at DESC NULLS LAST, r.id DESC) = 1
