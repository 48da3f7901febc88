WITH p AS (SELECT browser_id AS device_id, "timestamp" AS ts, is_connected, global_school_id FROM ({{_pings_dedup}}) WHERE browser_id IS NOT NULL),
m AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM p),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY device_id ORDER BY ts, fresh DESC ROWS UNBOUNDED PRECEDING) AS session FROM m)
SELECT device_id, timezone('UTC', min(ts)) AS started_at, timezone('UTC', max(ts)) AS ended_at, count(*) AS pings,
       count(*) FILTER (WHERE is_connected) AS connected, count(*) FILTER (WHERE NOT is_connected) AS failed, max(global_school_id) AS school_id_global
FROM n GROUP BY device_id, session
