WITH {{_lookup_and_app}},
f AS (SELECT school_id_global, min(date) AS first_date FROM app WHERE school_id_global IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(d AS DATE) AS snapshot_date FROM generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 7 DAY) g(d))
SELECT s.snapshot_date, f.school_id_global, f.first_date,
       (SELECT count(*) FROM generate_series(greatest(f.first_date, s.snapshot_date - 30), s.snapshot_date, INTERVAL 1 DAY) x(d)
        WHERE isodow(x.d) <= 5) AS weekdays
FROM f JOIN s ON f.first_date <= s.snapshot_date
