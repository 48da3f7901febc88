WITH {{_lookup_and_app}},
h AS ({{_consistency_history}}),
r AS (
  SELECT h.*, CASE WHEN consistency_score IS NOT NULL THEN
           row_number() OVER (PARTITION BY snapshot_date, iso3_code, consistency_score IS NULL
                              ORDER BY consistency_score DESC, school_id_global) END AS country_rank
  FROM h
)
SELECT snapshot_date, school_id_global, iso3_code, consistency_score, CAST(country_rank AS INTEGER) AS country_rank,
       CAST(lag(country_rank) OVER w AS INTEGER) AS prev_country_rank,
       CAST(lag(country_rank) OVER w - country_rank AS INTEGER) AS country_rank_delta
FROM r WINDOW w AS (PARTITION BY school_id_global ORDER BY snapshot_date)
