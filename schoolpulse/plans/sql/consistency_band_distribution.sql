WITH {{_lookup_and_app}},
h AS ({{_consistency_history}})
SELECT snapshot_date, iso3_code, coalesce(consistency_classification, 'Insufficient') AS band, count(*) AS schools,
       avg(consistency_score) AS avg_score,
       CAST(round(CAST(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY snapshot_date, iso3_code)
                       AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct
FROM h GROUP BY snapshot_date, iso3_code, coalesce(consistency_classification, 'Insufficient')
