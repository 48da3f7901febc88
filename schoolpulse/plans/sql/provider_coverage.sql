SELECT country, provider, count(DISTINCT trim(school_id_govt)) AS schools,
       min(date) AS first_date, max(date) AS last_date
FROM qos_daily GROUP BY country, provider
UNION ALL
SELECT country, 'all', count(DISTINCT trim(school_id_govt)), min(date), max(date)
FROM qos_daily GROUP BY country
