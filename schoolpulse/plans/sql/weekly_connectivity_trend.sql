WITH r AS (
  SELECT c.iso3_format, w.year, w.week, w.school_id, w.connectivity
  FROM weekly_status w
  JOIN map_schools m ON m.id = w.school_id AND m.deleted IS NULL
  LEFT JOIN countries c ON c.id = m.country_id
  WHERE w.deleted IS NULL
)
SELECT iso3_format, year, week, count(DISTINCT school_id) AS schools,
       count(DISTINCT CASE WHEN connectivity THEN school_id END) AS connected,
       count(DISTINCT CASE WHEN NOT connectivity THEN school_id END) AS not_connected,
       count(DISTINCT CASE WHEN connectivity IS NULL THEN school_id END) AS unknown,
       CAST(round(CAST(count(DISTINCT CASE WHEN connectivity THEN school_id END) * 100.0
                       / count(DISTINCT school_id) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_connected
FROM r GROUP BY iso3_format, year, week
