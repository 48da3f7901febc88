WITH {{_lookup_and_app}},
h AS ({{_consistency_history}}),
p AS (SELECT *, lag(snapshot_date) OVER w AS prev_snapshot_date, lag(consistency_score) OVER w AS prev_score,
             lag(consistency_classification) OVER w AS prev_classification, lag(classification_rank) OVER w AS prev_rank
      FROM h WINDOW w AS (PARTITION BY school_id_global ORDER BY snapshot_date))
SELECT snapshot_date, school_id_global, consistency_score, consistency_classification, classification_rank,
       prev_snapshot_date, prev_score, prev_classification, prev_rank,
       CAST(round(CAST(consistency_score AS DECIMAL(10, 1)) - CAST(prev_score AS DECIMAL(10, 1)), 1) AS DOUBLE) AS score_delta
FROM p WHERE snapshot_date = DATE '2025-06-30'
