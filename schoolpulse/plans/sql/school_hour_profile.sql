WITH {{_lookup_and_app}}
SELECT iso3_code, day_name, local_hour, count(DISTINCT id) AS tests, count(DISTINCT school_id_global) AS schools,
       local_hour BETWEEN 8 AND 16 AS within_hours
FROM app WHERE local_ts IS NOT NULL
GROUP BY iso3_code, day_name, local_hour
