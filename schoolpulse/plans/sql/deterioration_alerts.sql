WITH {{_lookup_and_app}},
h AS ({{_consistency_history}}),
p AS (
  SELECT *, lag(consistency_score) OVER w AS prev_score, lag(classification_rank) OVER w AS prev_rank
  FROM h WINDOW w AS (PARTITION BY school_id_global ORDER BY snapshot_date)
), d AS (
  SELECT *, CAST(round(CAST(consistency_score AS DECIMAL(10, 1)) - CAST(prev_score AS DECIMAL(10, 1)), 1) AS DOUBLE) AS score_delta
  FROM p
), f AS (
  SELECT *, coalesce(score_delta <= -10, false) AS dropped,
         coalesce(classification_rank < prev_rank AND classification_rank > 0 AND prev_rank > 0, false) AS band_down
  FROM d
)
SELECT snapshot_date, school_id_global, consistency_score, prev_score, score_delta,
       consistency_score IS NOT NULL AND prev_score IS NOT NULL AND (dropped OR band_down) AS deterioration_flag,
       CASE WHEN consistency_score IS NOT NULL AND prev_score IS NOT NULL AND (dropped OR band_down) THEN
         concat_ws('; ', CASE WHEN dropped THEN 'Score drop >=10pts' END, CASE WHEN band_down THEN 'Band downgrade' END)
       END AS reason_long,
       CASE WHEN consistency_score IS NOT NULL AND prev_score IS NOT NULL AND (dropped OR band_down) THEN
         CASE WHEN dropped AND band_down THEN 'both' WHEN dropped THEN 'Score drop' ELSE 'Band drop' END
       END AS reason_short
FROM f
