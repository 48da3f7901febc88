SELECT country, trim(school_id_govt) AS school_id_govt, provider, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, CAST(max(date) - min(date) AS INTEGER) AS span_days,
       count(DISTINCT date) = 1 AS is_one_shot, sum("count") AS total_samples
FROM (SELECT DISTINCT * FROM qos_daily)
GROUP BY country, trim(school_id_govt), provider
