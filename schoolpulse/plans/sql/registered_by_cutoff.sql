SELECT id, global_school_id, country_id, timezone('UTC', rt_registration_date) AS rt_registration_date
FROM map_schools
WHERE deleted IS NULL AND rt_registered AND rt_registration_date <= TIMESTAMPTZ '2025-06-29 00:00:00+00'
