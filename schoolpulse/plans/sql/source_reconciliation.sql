WITH {{_lookup_and_app}},
a AS (SELECT min(iso3_code) AS country, school_id_global FROM app WHERE school_id_global IS NOT NULL GROUP BY 2),
f AS (SELECT DISTINCT country, school_id_global FROM qos_daily WHERE school_id_global IS NOT NULL),
u AS (SELECT country, count(DISTINCT trim(school_id_govt)) AS n FROM qos_daily WHERE school_id_global IS NULL GROUP BY 1),
c AS (SELECT DISTINCT country FROM f)
SELECT c.country,
       (SELECT count(*) FROM f JOIN a USING (school_id_global) WHERE f.country = c.country) AS both,
       (SELECT count(*) FROM a WHERE a.country = c.country
          AND NOT EXISTS (SELECT 1 FROM f WHERE f.school_id_global = a.school_id_global)) AS app_only,
       (SELECT count(*) FROM f WHERE f.country = c.country
          AND NOT EXISTS (SELECT 1 FROM a WHERE a.school_id_global = f.school_id_global)) AS feed_only,
       coalesce((SELECT n FROM u WHERE u.country = c.country), 0) AS feed_unmatched
FROM c
