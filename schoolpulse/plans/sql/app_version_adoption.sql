WITH {{_lookup_and_app}},
r AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM app WHERE device_id IS NOT NULL),
g AS (SELECT iso3_code, month, app_version, count(DISTINCT device_id) AS devices, count(DISTINCT id) AS tests
      FROM r GROUP BY iso3_code, month, app_version),
t AS (SELECT iso3_code, month, count(DISTINCT device_id) AS total FROM r GROUP BY iso3_code, month)
SELECT g.iso3_code, g.month, g.app_version, g.devices, g.tests,
       CAST(round(CAST(g.devices * 100.0 / t.total AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pct_devices
FROM g JOIN t ON g.iso3_code IS NOT DISTINCT FROM t.iso3_code AND g.month = t.month
