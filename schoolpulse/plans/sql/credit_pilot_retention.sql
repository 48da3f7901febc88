WITH {{_lookup_and_app}},
m AS (SELECT DISTINCT school_id_global AS s, iso3_code, CAST(date_trunc('month', date) AS DATE) AS month FROM app
      WHERE school_id_global IS NOT NULL AND date < DATE '2025-07-01'),
f AS (SELECT s, any_value(iso3_code) AS iso3_code, min(month) AS cohort_month FROM m GROUP BY s),
g AS (SELECT f.*, coalesce(c.status, 'not included') AS credit_status FROM f LEFT JOIN credit_schools c ON c.school_id_global = f.s),
k AS (SELECT g.*, unnest(range(0, date_diff('month', cohort_month, DATE '2025-06-01') + 1)) AS n FROM g)
SELECT k.iso3_code, k.credit_status, k.cohort_month, CAST(k.n AS INTEGER) AS months_since, count(*) AS schools, count(m.s) AS active, count(m.s) * 100.0 / count(*) AS pct_active
FROM k LEFT JOIN m ON m.s = k.s AND m.month = k.cohort_month + to_months(CAST(k.n AS INTEGER))
GROUP BY ALL
