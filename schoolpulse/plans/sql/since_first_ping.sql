WITH {{_lookup_and_app}},
d AS (SELECT school_id_global, date, count(DISTINCT id) AS tests FROM app WHERE school_id_global IS NOT NULL GROUP BY 1, 2),
p AS (SELECT global_school_id, CAST(timezone('UTC', min("timestamp")) AS DATE) AS first_ping_date
      FROM pings WHERE global_school_id IS NOT NULL GROUP BY 1)
SELECT d.school_id_global, d.date, d.tests, p.first_ping_date
FROM d JOIN p ON p.global_school_id = d.school_id_global
WHERE d.date >= p.first_ping_date
