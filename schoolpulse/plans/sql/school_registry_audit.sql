WITH ids AS (SELECT school_id_global AS s FROM school_master UNION SELECT global_school_id FROM schools UNION SELECT global_school_id FROM map_schools
             UNION SELECT global_school_id FROM registrations UNION SELECT global_school_id FROM speed_tests UNION SELECT global_school_id FROM pings),
a AS (SELECT global_school_id AS s, count(*) FILTER (WHERE deleted IS NULL) AS live, count(deleted) AS gone FROM schools GROUP BY 1),
m AS (SELECT global_school_id AS s, count(*) FILTER (WHERE deleted IS NULL) AS live, count(deleted) AS gone FROM map_schools GROUP BY 1),
c AS (SELECT s, count(DISTINCT upper(iso)) AS n FROM (
        SELECT school_id_global AS s, country AS iso FROM school_master
        UNION ALL SELECT global_school_id, iso3_format FROM schools x JOIN countries k ON k.id = x.country_id WHERE deleted IS NULL
        UNION ALL SELECT global_school_id, iso3_format FROM map_schools x JOIN countries k ON k.id = x.country_id WHERE deleted IS NULL) GROUP BY 1),
g AS (SELECT s, count(DISTINCT nullif(trim(govt), '')) AS n FROM (
        SELECT school_id_global AS s, school_id_govt AS govt FROM school_master
        UNION ALL SELECT global_school_id, external_id FROM schools WHERE deleted IS NULL) GROUP BY 1),
r AS (SELECT global_school_id AS s, count(DISTINCT user_id) AS n FROM registrations GROUP BY 1),
t AS (SELECT global_school_id AS s, count(DISTINCT id) AS n FROM speed_tests GROUP BY 1),
p AS (SELECT global_school_id AS s, count(DISTINCT id) AS n FROM pings GROUP BY 1)
SELECT ids.s AS school_id_global, ids.s IN (SELECT school_id_global FROM school_master) AS in_master,
       coalesce(a.live, 0) AS app_live, coalesce(a.gone, 0) AS app_deleted, coalesce(m.live, 0) AS map_live, coalesce(m.gone, 0) AS map_deleted,
       coalesce(c.n, 0) AS countries, coalesce(g.n, 0) AS govt_ids, coalesce(r.n, 0) AS devices, coalesce(t.n, 0) AS tests, coalesce(p.n, 0) AS pings
FROM ids LEFT JOIN a USING (s) LEFT JOIN m USING (s) LEFT JOIN c USING (s) LEFT JOIN g USING (s) LEFT JOIN r USING (s) LEFT JOIN t USING (s) LEFT JOIN p USING (s)
WHERE ids.s IS NOT NULL
