WITH {{_lookup_and_app}},
z AS (SELECT s.global_school_id AS s, coalesce((SELECT min(k.timezone) FROM country_zones k WHERE k.iso3 = c.iso3_format), 'UTC') AS tz
      FROM (SELECT * FROM schools WHERE global_school_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY global_school_id ORDER BY id DESC) = 1) s
      LEFT JOIN countries c ON c.id = s.country_id),
p AS (SELECT z.s, coalesce(p.browser_id, '-') AS b, CAST(timezone(z.tz, p."timestamp") AS DATE) AS d, hour(timezone(z.tz, p."timestamp")) BETWEEN 8 AND 19 AS h,
             p.is_connected AS up, p.latency, p.app_local_uuid AS u
      FROM ({{_pings_dedup}}) p JOIN z ON z.s = p.global_school_id
      WHERE p."timestamp" >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND p."timestamp" < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
pd AS (SELECT s, b, d, count(*) AS pings, count(*) FILTER (WHERE up) AS ups, count(DISTINCT u) AS installs, avg(latency) AS ping_latency_ms,
              count(*) FILTER (WHERE h) AS school_pings, count(*) FILTER (WHERE h AND up) AS school_connected, count(*) FILTER (WHERE h AND NOT up) AS school_disconnected,
              count(*) FILTER (WHERE NOT h) AS other_pings, count(*) FILTER (WHERE NOT h AND up) AS other_connected, count(*) FILTER (WHERE NOT h AND NOT up) AS other_disconnected
       FROM p GROUP BY 1, 2, 3),
gb AS (SELECT id, any_value(data_uploaded) AS up, any_value(data_usage) AS used FROM speed_tests GROUP BY 1),
td AS (SELECT a.school_id_global AS s, coalesce(a.device_id, '-') AS b, CAST(timezone(z.tz, timezone('UTC', a.created_at)) AS DATE) AS d, count(*) AS num_tests,
              avg(a.download_mbps) AS avg_download_mbps, avg(a.upload_mbps) AS avg_upload_mbps, avg(a.latency_ms) AS avg_latency_ms,
              count(*) FILTER (WHERE notes = 'startup') AS startup_tests, count(*) FILTER (WHERE notes = 'daily') AS daily_tests,
              count(*) FILTER (WHERE notes = 'manual') AS manual_tests, count(*) FILTER (WHERE notes NOT IN ('startup', 'daily', 'manual')) AS other_tests,
              sum(a.data_downloaded_gb) AS downloaded_gb, sum(round(gb.up / 1000, 2) / 1048576) AS uploaded_gb, sum(round(gb.used / 1000, 2) / 1048576) AS usage_gb,
              arg_max(a.app_version, (a.created_at, a.id)) FILTER (WHERE a.app_version IS NOT NULL) AS version
       FROM app a JOIN z ON z.s = a.school_id_global JOIN gb ON gb.id = a.id WHERE a.created_at > TIMESTAMP '2025-05-01 00:00:00' GROUP BY 1, 2, 3),
v AS (SELECT school_id_global AS s, device_id AS b, max(current_version) AS version FROM ({{_appversion_funnel}}) GROUP BY 1, 2)
SELECT s AS school_id_global, nullif(b, '-') AS device_id, d AS date, pings,
       CAST(round(CAST(ups * 1.0 / pings AS DECIMAL(38, 9)), 2) AS DOUBLE) AS uptime, installs, ping_latency_ms, school_pings, school_connected, school_disconnected,
       CAST(round(CAST(school_connected * 1.0 / nullif(school_pings, 0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS school_uptime, 48 - coalesce(school_pings, 0) AS missing_pings,
       other_pings, other_connected, other_disconnected, td.* EXCLUDE (s, b, d, version), coalesce(td.version, v.version) AS app_version
FROM pd FULL JOIN td USING (s, b, d) LEFT JOIN v USING (s, b) JOIN (SELECT s, min(d) AS first FROM pd GROUP BY 1) f USING (s)
WHERE d >= f.first AND d < DATE '2025-07-01'
