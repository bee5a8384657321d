WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT retailer_id, transaction_id, item_id, return_fraud, model_pred, return_rate, num_pur, num_ret, amt_ret, amount,
       num_true_ret, days_since_last_return, item_repeat_return_ratio, return_acceleration,
       return_to_purchase_ratio, avg_return_amount, high_value_return_flag
FROM feat
