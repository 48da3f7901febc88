WITH {{_fact_ctes}},
r AS ({{_registered_schools}})
SELECT country, install_status, count(*) AS schools, count(*) FILTER (WHERE is_registered = 'Yes') AS registered,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY country) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS share_pct
FROM r GROUP BY country, install_status
