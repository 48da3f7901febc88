WITH school_lookup AS ({{_school_lookup}}),
p AS (
  SELECT l.school_id_global, p.browser_id AS device_id,
         date_trunc('hour', timezone(l.timezone, p."timestamp")) AS local_date_hour, p.is_connected, p.latency
  FROM ({{_pings_dedup}}) p
  LEFT JOIN school_lookup l ON l.school_id_global = p.global_school_id
)
SELECT school_id_global, device_id, local_date_hour, count(*) AS n, count(*) FILTER (WHERE is_connected) AS connected,
       CAST(round(CAST(count(*) FILTER (WHERE is_connected) / count(*) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS uptime,
       CAST(round(CAST(count(*) / 4 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS availability,
       4 - count(*) AS missing, avg(latency) AS avg_latency
FROM p GROUP BY school_id_global, device_id, local_date_hour
