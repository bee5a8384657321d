WITH {{_model_data}},
g AS (SELECT i AS step, i::DOUBLE * 0.01::DOUBLE AS threshold FROM range(0, 101) t(i)),
c AS (
  SELECT g.step, g.threshold,
         count(*) FILTER (WHERE s.label = 1 AND s.score >= g.threshold) AS tp,
         count(*) FILTER (WHERE s.label = 0 AND s.score >= g.threshold) AS fp
  FROM g LEFT JOIN scored s ON TRUE GROUP BY g.step, g.threshold
)
SELECT step::INTEGER AS step, threshold, tp, fp, 150.0::DOUBLE * tp - 50.0::DOUBLE * fp AS net FROM c ORDER BY step
