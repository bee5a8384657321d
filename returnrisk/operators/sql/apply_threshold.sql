WITH {{_model_data}}
SELECT retailer_id, transaction_id, item_id, model_pred AS fraud_probability,
       CASE WHEN model_pred >= 0.5 THEN 1 WHEN model_pred IS NOT NULL THEN 0 END AS fraud_prediction,
       CASE WHEN model_pred >= 0.5 THEN 'fraud' WHEN model_pred IS NOT NULL THEN 'legitimate' END AS decision
FROM md
