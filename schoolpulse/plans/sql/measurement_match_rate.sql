WITH school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
b AS (SELECT id, school_id_global, upper(trim(client_country)) AS client_country, source_type FROM app
      UNION ALL
      SELECT id, school_id_global, upper(trim(client_country)), source_type FROM mlab)
SELECT client_country, source_type, count(DISTINCT id) AS tests,
       count(DISTINCT id) FILTER (WHERE school_id_global IS NOT NULL) AS matched,
       CAST(round(CAST(count(DISTINCT id) FILTER (WHERE school_id_global IS NOT NULL) * 100.0 / count(DISTINCT id)
                       AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_matched
FROM b GROUP BY client_country, source_type
