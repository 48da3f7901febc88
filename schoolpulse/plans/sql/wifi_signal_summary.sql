WITH {{_lookup_and_app}},
w AS (SELECT id, CASE WHEN json_valid(wifi_connections) AND json_type(wifi_connections) = 'ARRAY'
                      THEN json_extract(wifi_connections, '$[0]') END AS w
      FROM speed_tests QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT a.iso3_code, json_extract_string(w.w, '$.model') AS model, count(DISTINCT a.id) AS tests,
       avg(TRY_CAST(json_extract_string(w.w, '$.quality') AS INTEGER)) AS avg_quality,
       avg(TRY_CAST(json_extract_string(w.w, '$.signalLevel') AS DOUBLE)) AS avg_signal,
       avg(a.download_mbps) AS avg_download_mbps
FROM app a JOIN w ON w.id = a.id
WHERE json_extract_string(w.w, '$.model') IS NOT NULL
GROUP BY 1, 2
