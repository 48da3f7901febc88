WITH d AS (SELECT DISTINCT country, trim(school_id_govt) AS school_id_govt, provider, date FROM qos_daily),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY country, school_id_govt, provider ORDER BY date) - 1 AS gap FROM d)
SELECT country, school_id_govt, provider, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS gap_days, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY country, school_id_govt, provider
