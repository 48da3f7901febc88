WITH {{_lookup_and_app}}
SELECT school_id_global, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS active_days,
       count(DISTINCT date) = 1 AS is_one_shot,
       count(DISTINCT date) FILTER (WHERE is_weekday AND local_hour BETWEEN 8 AND 16) AS school_time_days,
       count(DISTINCT id) AS tests
FROM app WHERE school_id_global IS NOT NULL
GROUP BY school_id_global
