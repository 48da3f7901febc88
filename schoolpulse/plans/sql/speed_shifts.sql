WITH school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
fact AS ({{_measurement_data}}),
days AS (
    SELECT school_id_global, date, avg(download_mbps) AS speed
    FROM fact WHERE school_id_global IS NOT NULL
    GROUP BY school_id_global, date HAVING avg(download_mbps) IS NOT NULL
),
splits AS (
    SELECT s.school_id_global, s.date AS shift_date,
           count(*) FILTER (WHERE d.date < s.date) AS days_before, count(*) FILTER (WHERE d.date >= s.date) AS days_after,
           avg(d.speed) FILTER (WHERE d.date < s.date) AS before_mbps, avg(d.speed) FILTER (WHERE d.date >= s.date) AS after_mbps,
           var_pop(d.speed) FILTER (WHERE d.date < s.date) * count(*) FILTER (WHERE d.date < s.date)
           + var_pop(d.speed) FILTER (WHERE d.date >= s.date) * count(*) FILTER (WHERE d.date >= s.date) AS unexplained,
           var_pop(d.speed) * count(*) AS variation
    FROM days s JOIN days d USING (school_id_global)
    GROUP BY s.school_id_global, s.date
)
SELECT school_id_global, shift_date, days_before, days_after, before_mbps, after_mbps, 1 - unexplained / variation AS share_explained
FROM splits WHERE days_before >= 5 AND days_after >= 5 AND variation > 0
QUALIFY row_number() OVER (PARTITION BY school_id_global ORDER BY round(unexplained / variation, 10), shift_date) = 1
