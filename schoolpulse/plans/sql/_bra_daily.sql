-- Brazil feed per trimmed government id and day against the school's benchmark.
SELECT d.school_id_govt, d.date, m.school_id_global,
       CASE WHEN m.num_students BETWEEN 1 AND 100 THEN '1-100'
            WHEN m.num_students BETWEEN 101 AND 200 THEN '101-200'
            WHEN m.num_students BETWEEN 201 AND 300 THEN '201-300'
            WHEN m.num_students > 300 THEN '300+' ELSE 'Unknown' END AS size_band,
       d.speed, d.upload, d.rtt, d.loss,
       coalesce(m.download_speed_benchmark, 50) AS benchmark,
       CASE WHEN d.speed >= coalesce(m.download_speed_benchmark, 50) THEN '1 - good'
            WHEN d.speed < coalesce(m.download_speed_benchmark, 50) AND d.speed > 1 THEN '2 - moderate'
            WHEN d.speed < 1 THEN '3 - bad' ELSE 'unknown' END AS status,
       CASE WHEN d.speed >= coalesce(m.download_speed_benchmark, 50) THEN 'pass' ELSE 'fail' END AS benchmark_check,
       d.speed / nullif(m.num_students, 0) AS mbps_per_student,
       CASE WHEN d.speed < m.num_students * 1.0 THEN 'fail' ELSE 'pass' END AS per_student_check,
       d.speed - coalesce(m.download_speed_benchmark, 50) AS gap,
       CAST(round(CAST(d.speed / nullif(coalesce(m.download_speed_benchmark, 50), 0) AS DECIMAL(38, 12)), 5) AS DOUBLE) AS ratio
FROM (SELECT trim(school_id_govt) AS school_id_govt, date, avg(speed_download_mean) AS speed,
             avg(speed_upload_mean) AS upload, avg(roundtrip_time_mean) AS rtt,
             avg(rtt_packet_loss_pct_mean) AS loss
      FROM (SELECT DISTINCT * FROM qos_daily WHERE country = 'BRA')
      GROUP BY trim(school_id_govt), date) d
LEFT JOIN (SELECT * FROM school_master WHERE country = 'BRA') m ON trim(m.school_id_govt) = d.school_id_govt
