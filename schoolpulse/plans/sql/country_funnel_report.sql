WITH m AS (SELECT s.id, s.connectivity_status AS st, c.iso3_format AS iso3, c.name, c.programme_region, c.itu_region, c.continent,
                  w.id AS w, w.connectivity AS up
           FROM map_schools s JOIN countries c ON c.id = s.country_id
           LEFT JOIN weekly_status w ON w.id = s.last_weekly_status_id AND w.school_id = s.id WHERE s.deleted IS NULL),
r AS (SELECT k.country, count(DISTINCT g.global_school_id) AS n, min(TRY_CAST(substr(g.created, 1, 10) AS DATE)) AS first
      FROM registrations g JOIN school_master k ON k.school_id_global = g.global_school_id GROUP BY 1),
p AS (SELECT country, provider, count(DISTINCT school_id_global) AS n, min(date) AS first FROM qos_daily GROUP BY 1, 2),
f AS (SELECT country, count(DISTINCT school_id_global) AS n, min(date) AS first FROM qos_daily GROUP BY 1)
SELECT m.iso3 AS iso3_code, m.name AS country_name, programme_region, itu_region, continent, count(*) AS mapped,
       coalesce(any_value(r.n), 0) AS registered, any_value(r.first) AS first_registration_date,
       (SELECT map_from_entries(list((provider, n))) FROM p WHERE p.country = m.iso3) AS provider_schools,
       (SELECT map_from_entries(list((provider, first))) FROM p WHERE p.country = m.iso3) AS provider_first_dates,
       any_value(f.n) AS feed_schools, any_value(f.first) AS feed_first_date,
       CAST(round(CAST(count(*) FILTER (WHERE w IS NOT NULL AND st IN ('good', 'moderate')) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_connected,
       CAST(round(CAST(count(*) FILTER (WHERE w IS NOT NULL AND st = 'no' AND NOT up) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_not_connected,
       CAST(round(CAST(count(*) FILTER (WHERE w IS NOT NULL AND st = 'unknown' AND up IS NULL) * 100.0 / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_unknown
FROM m LEFT JOIN r ON r.country = m.iso3 LEFT JOIN f ON f.country = m.iso3
GROUP BY m.iso3, m.name, programme_region, itu_region, continent
