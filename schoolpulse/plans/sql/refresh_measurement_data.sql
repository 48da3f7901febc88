WITH {{_fact_ctes}}
SELECT id, school_id_global, date, created_at, download_mbps, source_type FROM fact
