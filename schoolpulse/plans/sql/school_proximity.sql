WITH schools AS (
    SELECT school_id_global AS id, lower(trim(connectivity)) = 'yes' AS connected,
           CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN radians(latitude) END AS lat, radians(longitude) AS lon
    FROM school_master
),
pairs AS (
    SELECT a.id, b.id AS other, b.connected,
           2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM schools a JOIN schools b ON a.id <> b.id AND a.lat IS NOT NULL AND b.lat IS NOT NULL
)
SELECT s.id AS school_id_global,
       CASE WHEN s.lat IS NOT NULL THEN count(*) FILTER (WHERE km <= 1) END AS schools_within_1km,
       CASE WHEN s.lat IS NOT NULL THEN count(*) FILTER (WHERE km <= 2) END AS schools_within_2km,
       CASE WHEN s.lat IS NOT NULL THEN count(*) FILTER (WHERE km <= 3) END AS schools_within_3km,
       min_by(other, (round(km, 9), other)) FILTER (WHERE p.connected) AS nearest_connected_id,
       min(km) FILTER (WHERE p.connected) AS nearest_connected_distance
FROM schools s LEFT JOIN pairs p ON p.id = s.id
GROUP BY s.id, s.lat
