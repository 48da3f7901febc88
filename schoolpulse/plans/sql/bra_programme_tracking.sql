WITH s AS (SELECT trim(school_id_govt) AS g FROM programme_schools UNION SELECT trim(school_id_govt) FROM school_master WHERE country = 'BRA'),
l AS (SELECT trim(school_id_govt) AS g, coalesce(bool_or(upper(trim(tax_exempt)) = 'TRUE'), false) AS tax_exempt,
             coalesce(bool_or(upper(trim(install)) = 'TRUE'), false) AS install FROM programme_schools GROUP BY 1),
m AS (SELECT trim(school_id_govt) AS g, max(admin1) AS admin1 FROM school_master WHERE country = 'BRA' GROUP BY 1),
d AS (SELECT school_id_govt AS g, count(DISTINCT date) AS days, count(DISTINCT date) FILTER (WHERE benchmark_check = 'pass') AS good
      FROM ({{_bra_daily}}) GROUP BY 1)
SELECT m.admin1, l.g IS NOT NULL AS listed, coalesce(l.tax_exempt, false) AS tax_exempt, coalesce(l.install, false) AS install,
       count(*) AS schools, count(d.g) AS monitored, coalesce(sum(d.days), 0) AS school_days, coalesce(sum(d.good), 0) AS good_days,
       CAST(round(CAST(sum(d.good) * 100.0 / sum(d.days) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_good
FROM s LEFT JOIN l ON l.g = s.g LEFT JOIN m ON m.g = s.g LEFT JOIN d ON d.g = s.g
GROUP BY ALL
