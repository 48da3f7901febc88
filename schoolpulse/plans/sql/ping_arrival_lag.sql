WITH p AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS arrival_date,
         epoch_us(created_at) - epoch_us("timestamp") AS lag_us
  FROM pings QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT arrival_date,
       CASE WHEN lag_us < 60000000 THEN '<1m' WHEN lag_us < 3600000000 THEN '<1h'
            WHEN lag_us < 86400000000 THEN '<1d' WHEN lag_us < 604800000000 THEN '<7d' ELSE '>=7d' END AS band,
       count(*) AS pings, CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM p GROUP BY ALL
