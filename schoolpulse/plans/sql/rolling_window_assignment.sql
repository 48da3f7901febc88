WITH {{_lookup_and_app}},
d AS (SELECT school_id_global, date, count(DISTINCT id) AS tests FROM app
      WHERE is_weekday AND local_hour BETWEEN 8 AND 16 AND school_id_global IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(x AS DATE) AS snapshot_date FROM generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 7 DAY) g(x))
SELECT s.snapshot_date, d.school_id_global, d.date, d.tests
FROM d JOIN s ON d.date BETWEEN s.snapshot_date - 30 AND s.snapshot_date
