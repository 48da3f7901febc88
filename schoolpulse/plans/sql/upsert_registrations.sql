WITH r AS (SELECT * FROM registrations QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT global_school_id, user_id, id, device_hardware_id, mac_address, timezone('UTC', created_at) AS created_at,
       timezone('UTC', min(created_at) OVER k) AS first_registered_at,
       TRY_CAST(substr(created, 1, 10) AS DATE) AS registration_date, app_version, is_active,
       count(*) OVER k AS registration_count
FROM r
WINDOW k AS (PARTITION BY global_school_id, user_id)
QUALIFY row_number() OVER (PARTITION BY global_school_id, user_id ORDER BY created_at DESC, id DESC) = 1
