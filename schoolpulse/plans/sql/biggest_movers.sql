WITH {{_lookup_and_app}},
h AS ({{_consistency_history}}),
d AS (
  SELECT snapshot_date, iso3_code, school_id_global,
         CAST(round(CAST(consistency_score AS DECIMAL(10, 1))
                    - CAST(lag(consistency_score) OVER (PARTITION BY school_id_global ORDER BY snapshot_date)
                           AS DECIMAL(10, 1)), 1) AS DOUBLE) AS score_delta
  FROM h
), e AS (
  SELECT *, max(score_delta) OVER g AS hi, min(score_delta) OVER g AS lo
  FROM d WINDOW g AS (PARTITION BY snapshot_date, iso3_code)
)
SELECT snapshot_date, iso3_code, school_id_global, 'gainer' AS direction, score_delta FROM e
WHERE score_delta > 0 AND score_delta = hi
UNION ALL
SELECT snapshot_date, iso3_code, school_id_global, 'decliner', score_delta FROM e
WHERE score_delta < 0 AND score_delta = lo
