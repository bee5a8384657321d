WITH {{_model_data}},
c AS (
  SELECT retailer_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM scored GROUP BY retailer_id
),
a AS (
  SELECT p.retailer_id,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u,
         count(*) AS pairs
  FROM scored p JOIN scored n ON p.retailer_id = n.retailer_id AND p.label = 1 AND n.label = 0
  GROUP BY p.retailer_id
)
SELECT c.retailer_id, c.rows, c.positives,
       coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce((2 * tp)::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       a.u / a.pairs AS roc_auc
FROM c LEFT JOIN a USING (retailer_id)
