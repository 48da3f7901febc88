-- M-Lab tests, one per id and matching school, matched on trimmed government id
-- and the client's ISO2 country; expects a school_lookup CTE.
SELECT t.id,
       l.school_id_global,
       l.school_id_govt,
       l.iso3_code,
       CAST(timezone('UTC', t.created_at) AS DATE) AS date,
       timezone('UTC', t.created_at) AS created_at,
       timezone(l.timezone, t.created_at) AS local_ts,
       CAST(hour(timezone(l.timezone, t.created_at)) AS INTEGER) AS local_hour,
       dayname(timezone(l.timezone, t.created_at)) AS day_name,
       coalesce(isodow(timezone(l.timezone, t.created_at)) <= 5, false) AS is_weekday,
       CASE WHEN hour(timezone(l.timezone, t.created_at)) BETWEEN 8 AND 16
            THEN '8am-4pm(within school hrs)' ELSE '5pm-7am(outside school hrs)' END AS time_window,
       CAST(round(CAST(t.download / 1000 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS download_mbps,
       CAST(round(CAST(t.upload / 1000 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS upload_mbps,
       t.latency AS latency_ms,
       CAST(round(CAST(t.data_downloaded / 1000 AS DECIMAL(38, 9)), 2) AS DOUBLE) / 1048576 AS data_downloaded_gb,
       t.isp AS detected_isp_raw,
       t.asn AS detected_isp_asn,
       t.cc AS client_country,
       CASE WHEN json_valid(t.server_info) THEN json_extract_string(t.server_info, '$.City') END AS server_location,
       coalesce(t.app_version, 'mlab') AS app_version,
       t.notes,
       t.browser_id AS device_id,
       'Mlab' AS source_type
FROM (SELECT *,
             CASE WHEN json_valid(client_info) THEN json_extract_string(client_info, '$.ISP') END AS isp,
             CASE WHEN json_valid(client_info) THEN json_extract_string(client_info, '$.ASN') END AS asn,
             CASE WHEN json_valid(client_info) THEN json_extract_string(client_info, '$.Country') END AS cc
      FROM speed_tests WHERE source = 'MLab'
      QUALIFY row_number() OVER (PARTITION BY id) = 1) t
LEFT JOIN school_lookup l
  ON l.school_id_govt = trim(t.school_id) AND l.iso2_code = upper(trim(t.cc))
