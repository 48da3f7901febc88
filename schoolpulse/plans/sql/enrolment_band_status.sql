SELECT size_band, status, count(*) AS school_days, count(DISTINCT school_id_govt) AS schools,
       avg(speed) AS avg_speed, avg(mbps_per_student) AS avg_mbps_per_student
FROM ({{_bra_daily}})
GROUP BY size_band, status
