recs AS (
  SELECT retailer_id, transaction_id, item_id,
         coalesce(return_fraud, FALSE) AS return_fraud, coalesce(model_pred, FALSE) AS model_pred,
         coalesce(CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END, 0.0) AS return_rate,
         coalesce(CASE WHEN isnan(num_pur) THEN NULL ELSE num_pur END, 0.0) AS num_pur,
         coalesce(CASE WHEN isnan(num_ret) THEN NULL ELSE num_ret END, 0.0) AS num_ret,
         coalesce(CASE WHEN isnan(num_true_ret) THEN NULL ELSE num_true_ret END, 0.0) AS num_true_ret,
         coalesce(CASE WHEN isnan(amt_ret) THEN NULL ELSE amt_ret END, 0.0) AS amt_ret,
         coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0.0) AS amount,
         new_pred
  FROM prediction_log
),
decisions AS (
  SELECT 'model_pred' AS model, 1 AS o, return_fraud::INTEGER AS label, model_pred::INTEGER AS prediction
  FROM prediction_log WHERE return_fraud IS NOT NULL AND model_pred IS NOT NULL
  UNION ALL
  SELECT 'new_pred', 2, return_fraud::INTEGER, new_pred::INTEGER
  FROM prediction_log WHERE return_fraud IS NOT NULL AND new_pred IS NOT NULL
),
models AS (SELECT * FROM (VALUES ('model_pred', 1), ('new_pred', 2)) v(model, o)),
mc AS (
  SELECT m.model, m.o,
         count(d.label) FILTER (WHERE d.label = 1 AND d.prediction = 1) AS tp,
         count(d.label) FILTER (WHERE d.label = 0 AND d.prediction = 1) AS fp,
         count(d.label) FILTER (WHERE d.label = 1 AND d.prediction = 0) AS fn,
         count(d.label) FILTER (WHERE d.label = 0 AND d.prediction = 0) AS tn
  FROM models m LEFT JOIN decisions d USING (model) GROUP BY m.model, m.o
),
ma AS (
  SELECT p.model,
         sum(CASE WHEN p.prediction > n.prediction THEN 1.0 WHEN p.prediction = n.prediction THEN 0.5 ELSE 0.0 END)
           / count(*) AS roc_auc
  FROM decisions p JOIN decisions n ON p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.model
),
mm AS (
  SELECT mc.model, mc.o, tp, fp, tp + fp + fn + tn AS rows,
         coalesce((tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
         coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
         coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
         coalesce((2 * tp)::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1,
         ma.roc_auc
  FROM mc LEFT JOIN ma USING (model)
)
