SELECT global_school_id, user_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS exact_repeats,
       timezone('UTC', min(created_at)) AS first_created_at, timezone('UTC', max(created_at)) AS last_created_at,
       count(DISTINCT device_hardware_id) AS hardware_ids
FROM registrations
GROUP BY global_school_id, user_id
HAVING count(*) > 1
