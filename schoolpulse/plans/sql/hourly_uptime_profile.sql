WITH school_lookup AS ({{_school_lookup}}),
p AS (
  SELECT l.iso3_code, CAST(hour(timezone(l.timezone, p."timestamp")) AS INTEGER) AS local_hour,
         p.is_connected, p.latency
  FROM ({{_pings_dedup}}) p JOIN school_lookup l ON l.school_id_global = p.global_school_id
)
SELECT iso3_code, local_hour, count(*) AS pings, count(*) FILTER (WHERE is_connected) AS connected,
       CAST(round(CAST(count(*) FILTER (WHERE is_connected) * 1.0 / count(*) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS uptime,
       avg(latency) AS avg_latency, local_hour BETWEEN 8 AND 20 AS is_school_hours
FROM p GROUP BY iso3_code, local_hour
