SELECT m.id, m.global_school_id, m.country_id, m.connectivity_status AS current, w.year, w.week, w.connectivity
FROM map_schools m
LEFT JOIN weekly_status w ON w.id = m.last_weekly_status_id AND w.school_id = m.id AND w.deleted IS NULL
WHERE m.deleted IS NULL
