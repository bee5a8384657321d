WITH {{_model_data}},
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM scored
)
SELECT coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce((2 * tp)::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
