SELECT country, trim(school_id_govt) AS school_id_govt, date, provider,
       max(school_id_global) AS school_id_global, count(*) AS rows, sum("count") AS samples,
       min(speed_download_min) AS download_min, avg(speed_download_mean) AS download_mean,
       max(speed_download_max) AS download_max, min(speed_upload_min) AS upload_min,
       avg(speed_upload_mean) AS upload_mean, max(speed_upload_max) AS upload_max,
       avg(roundtrip_time_mean) AS rtt_mean, avg(rtt_packet_loss_pct_mean) AS loss_mean,
       sum(inbound_traffic_sum) AS inbound, sum(outbound_traffic_sum) AS outbound
FROM (SELECT DISTINCT * FROM qos_daily)
GROUP BY country, trim(school_id_govt), date, provider
