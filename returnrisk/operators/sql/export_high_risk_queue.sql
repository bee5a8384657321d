WITH {{_model_data}}
SELECT row_number() OVER (ORDER BY model_pred DESC, retailer_id, transaction_id, item_id) AS position,
       retailer_id, transaction_id, item_id, return_fraud, model_pred AS fraud_probability, 1 AS fraud_prediction,
       return_rate, num_pur, num_ret, amt_ret, amount
FROM md WHERE model_pred >= 0.5
