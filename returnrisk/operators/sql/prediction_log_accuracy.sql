WITH {{_records}}
SELECT CASE WHEN new_pred IS NOT NULL THEN 'new_pred' ELSE 'model_pred' END AS source,
       count(*) AS records,
       count(*) FILTER (WHERE coalesce(new_pred, model_pred) = return_fraud) AS correct,
       count(*) FILTER (WHERE coalesce(new_pred, model_pred) = return_fraud)::DOUBLE / count(*) AS accuracy
FROM recs GROUP BY 1
