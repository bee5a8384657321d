WITH {{_model_data}}
SELECT retailer_id, transaction_id, item_id, return_fraud AS label, model_pred AS score,
       CASE WHEN model_pred >= 0.5 THEN 1 WHEN model_pred IS NOT NULL THEN 0 END AS prediction
FROM md
