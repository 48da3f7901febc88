WITH school_lookup AS ({{_school_lookup}}),
p AS (SELECT l.school_id_global, l.iso3_code, p.browser_id, p.is_connected,
             timezone(l.timezone, p."timestamp") AS lt
      FROM ({{_pings_dedup}}) p JOIN school_lookup l ON l.school_id_global = p.global_school_id),
dd AS (SELECT school_id_global, iso3_code, browser_id, CAST(lt AS DATE) AS date, count(*) AS n,
              count(*) FILTER (WHERE is_connected) AS c, count(is_connected) AS d
       FROM p WHERE isodow(lt) <= 5 AND hour(lt) BETWEEN 8 AND 19 GROUP BY ALL)
SELECT school_id_global, iso3_code, CAST(date_trunc('week', date) AS DATE) AS week,
       count(DISTINCT browser_id) AS devices, count(*) AS device_days, sum(n) AS pings, sum(c) AS connected,
       count(*) * 48 AS expected, count(*) * 48 - sum(n) AS missing,
       CAST(round(CAST(sum(c) * 1.0 / nullif(sum(d), 0) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS uptime
FROM dd GROUP BY school_id_global, iso3_code, CAST(date_trunc('week', date) AS DATE)
