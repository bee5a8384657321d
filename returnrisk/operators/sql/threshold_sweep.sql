WITH {{_model_data}},
g AS (SELECT i AS step, i::DOUBLE * 0.01::DOUBLE AS threshold FROM range(0, 101) t(i)),
c AS (
  SELECT g.step, g.threshold,
         count(*) FILTER (WHERE s.label = 1 AND s.score >= g.threshold) AS tp,
         count(*) FILTER (WHERE s.label = 0 AND s.score >= g.threshold) AS fp,
         count(*) FILTER (WHERE s.label = 1 AND s.score < g.threshold) AS fn
  FROM g LEFT JOIN scored s ON TRUE GROUP BY g.step, g.threshold
)
SELECT step::INTEGER AS step, threshold,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce((2 * tp)::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c ORDER BY step
