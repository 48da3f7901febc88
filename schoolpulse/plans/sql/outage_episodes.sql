WITH p AS (SELECT browser_id AS device_id, "timestamp" AS ts, is_connected, global_school_id,
                  lower(regexp_replace(split_part(regexp_replace(error_message, '^\s+|\s+$', '', 'g'), chr(10), 1), '^\s+|\s+$', '', 'g')) AS error
           FROM ({{_pings_dedup}}) WHERE browser_id IS NOT NULL AND is_connected IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE is_connected) OVER w AS ups,
             lead(ts) OVER w AS next_ts, lead(is_connected) OVER w AS next_up
      FROM p WINDOW w AS (PARTITION BY device_id ORDER BY ts, is_connected ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT * FROM n WHERE NOT is_connected),
e AS (SELECT device_id, ups, error, row_number() OVER (PARTITION BY device_id, ups ORDER BY count(*) DESC, error) AS r
      FROM f WHERE error IS NOT NULL GROUP BY device_id, ups, error),
g AS (SELECT device_id, ups, min(ts) AS a, max(ts) AS b, max(CASE WHEN next_up THEN next_ts END) AS c, count(*) AS k, max(global_school_id) AS s
      FROM f GROUP BY device_id, ups)
SELECT g.device_id, timezone('UTC', a) AS started_at, timezone('UTC', b) AS last_failed_at, timezone('UTC', c) AS recovered_at,
       date_diff('microsecond', a, c) / 60000000.0 AS minutes_down, k AS failed_pings, s AS school_id_global, e.error AS main_error
FROM g LEFT JOIN e ON e.device_id = g.device_id AND e.ups = g.ups AND e.r = 1
