WITH s AS (
  SELECT c.iso3_format, coalesce(m.connectivity_status, 'missing') AS status
  FROM map_schools m LEFT JOIN countries c ON c.id = m.country_id
  WHERE m.deleted IS NULL
)
SELECT iso3_format, status, count(*) AS schools,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY iso3_format) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct
FROM s GROUP BY iso3_format, status
