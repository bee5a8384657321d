WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT row_number() OVER (ORDER BY retailer_id, transaction_id, item_id)::INTEGER AS position,
       retailer_id, transaction_id, item_id, num_ret, num_true_ret, return_to_purchase_ratio, days_since_last_return,
       item_repeat_return_ratio, return_acceleration, avg_return_amount, high_value_return_flag
FROM feat ORDER BY retailer_id, transaction_id, item_id LIMIT 5
