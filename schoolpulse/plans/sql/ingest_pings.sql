SELECT id, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at, is_connected,
       error_message, global_school_id, app_local_uuid, browser_id, latency,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM pings QUALIFY row_number() OVER (PARTITION BY id) = 1
