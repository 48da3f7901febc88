-- Weekly consistency rows: Mondays from 2024-01-01 to 2025-07-01, windows S-30..S,
-- school-time app tests per UTC date; expects school_lookup and app CTEs.
SELECT snapshot_date, school_id_global, iso3_code, weekdays AS school_weekdays_in_period,
       active AS active_weekdays, meeting AS days_meeting_target, total AS total_tests,
       CAST(quality AS DOUBLE) AS avg_daily_quality_pct,
       CAST(round(CAST(active * 100.0 / nullif(weekdays, 0) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS coverage_rate_pct,
       active >= 5 AS data_sufficiency_flag,
       CASE WHEN active >= 5 THEN CAST(round(CAST(active * quality / weekdays AS DECIMAL(38, 9)), 1) AS DOUBLE) END
         AS consistency_score,
       CASE WHEN active < 5 THEN NULL
            WHEN active * quality / weekdays >= 80 THEN 'Excellent'
            WHEN active * quality / weekdays >= 60 THEN 'Good'
            WHEN active * quality / weekdays >= 40 THEN 'Moderate'
            WHEN active * quality / weekdays >= 20 THEN 'Low' ELSE 'Minimal' END AS consistency_classification,
       CAST(CASE WHEN active < 5 THEN 0
            WHEN active * quality / weekdays >= 80 THEN 5
            WHEN active * quality / weekdays >= 60 THEN 4
            WHEN active * quality / weekdays >= 40 THEN 3
            WHEN active * quality / weekdays >= 20 THEN 2 ELSE 1 END AS INTEGER) AS classification_rank
FROM (
  SELECT a.*, f.first_date,
         (SELECT count(*) FROM generate_series(greatest(f.first_date, a.snapshot_date - 30), a.snapshot_date,
                                               INTERVAL 1 DAY) x(d) WHERE isodow(x.d) <= 5) AS weekdays,
         round(CAST(a.capped * 100.0 / (a.active * 4) AS DECIMAL(38, 9)), 1) AS quality
  FROM (
    SELECT s.snapshot_date, d.school_id_global, max(d.iso3_code) AS iso3_code, count(*) AS active,
           count(*) FILTER (WHERE d.n >= 4) AS meeting, sum(d.n) AS total, sum(least(d.n, 4)) AS capped
    FROM (SELECT school_id_global, date, max(iso3_code) AS iso3_code, count(DISTINCT id) AS n FROM app
          WHERE is_weekday AND local_hour BETWEEN 8 AND 16 AND school_id_global IS NOT NULL GROUP BY 1, 2) d
    JOIN (SELECT CAST(x AS DATE) AS snapshot_date
          FROM generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 7 DAY) g(x)) s
      ON d.date BETWEEN s.snapshot_date - 30 AND s.snapshot_date
    GROUP BY s.snapshot_date, d.school_id_global
  ) a
  JOIN (SELECT school_id_global, min(date) AS first_date FROM app GROUP BY 1) f USING (school_id_global)
)
