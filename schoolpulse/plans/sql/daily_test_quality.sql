WITH {{_lookup_and_app}}
SELECT school_id_global, date, count(DISTINCT id) AS tests,
       count(DISTINCT id) FILTER (WHERE notes = 'startup') AS startup,
       count(DISTINCT id) FILTER (WHERE notes = 'daily') AS daily,
       count(DISTINCT id) FILTER (WHERE notes = 'manual') AS manual,
       count(DISTINCT id) FILTER (WHERE notes = 'first') AS first,
       count(DISTINCT id) >= 4 AS meets_target,
       CAST(round(CAST(least(count(DISTINCT id), 4) * 100.0 / 4 AS DECIMAL(38, 9)), 1) AS DOUBLE) AS quality_pct
FROM app
WHERE is_weekday AND local_hour BETWEEN 8 AND 16 AND school_id_global IS NOT NULL
GROUP BY school_id_global, date
