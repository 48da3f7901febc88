-- Ids of tests whose download and upload both have a final snapshot, enough bytes and a usual length.
SELECT id FROM (
  SELECT id, unnest([coalesce(nullif(json_extract(r, '$."NDTResult.S2C"'), 'null'), json_extract(r, '$.NDTResult.S2C')),
                     coalesce(nullif(json_extract(r, '$."NDTResult.C2S"'), 'null'), json_extract(r, '$.NDTResult.C2S'))]) AS way
  FROM (SELECT id, CASE WHEN json_valid(results) THEN CAST(results AS JSON) END AS r FROM speed_tests
        WHERE source IN ('DesktopApp', 'MLab') QUALIFY row_number() OVER (PARTITION BY id) = 1))
GROUP BY id
HAVING bool_and(coalesce(json_type(way, '$.LastServerMeasurement') = 'OBJECT', false)
  AND coalesce(TRY_CAST(json_extract_string(way, '$.LastServerMeasurement.TCPInfo.BytesAcked') AS BIGINT) >= 8192, true)
  AND coalesce(TRY_CAST(json_extract_string(way, '$.LastClientMeasurement.ElapsedTime') AS DOUBLE) BETWEEN 9 AND 60, true))
