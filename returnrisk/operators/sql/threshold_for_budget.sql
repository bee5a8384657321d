-- Tries every threshold against every day.
WITH {{_model_data}},
{{_ledger}},
once AS (
  SELECT retailer_id, transaction_id, item_id, max(model_pred) AS score FROM md
  WHERE model_pred IS NOT NULL GROUP BY ALL
),
dated AS (
  SELECT once.*, return_time::DATE AS day FROM once
  LEFT JOIN (SELECT DISTINCT retailer_id, transaction_id, item_id, return_time FROM rr) USING (retailer_id, transaction_id, item_id)
),
steps AS (SELECT i::INTEGER AS step, i * 0.01::DOUBLE AS threshold FROM range(101) r(i)),
days AS (
  SELECT step, day, count(*) AS n FROM steps JOIN dated ON score >= threshold GROUP BY step, day
),
flagged AS (
  SELECT step, threshold, coalesce(max(n) FILTER (WHERE day IS NOT NULL), 0) AS max_flagged,
         coalesce(max(n) FILTER (WHERE day IS NULL AND n IS NOT NULL), 0) AS undated_flagged
  FROM steps LEFT JOIN days USING (step) GROUP BY step, threshold
),
chosen AS (SELECT * FROM flagged WHERE max_flagged <= 5 ORDER BY step LIMIT 1),
quality AS (
  SELECT step, count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
  FROM chosen, scored GROUP BY step
)
SELECT 5::BIGINT AS budget, step, threshold, max_flagged, undated_flagged,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT 1) LEFT JOIN chosen ON TRUE LEFT JOIN quality USING (step)
