WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT count(*) AS total_rows, avg(num_true_ret) AS avg_num_true_ret,
       avg(return_to_purchase_ratio) AS avg_return_to_purchase_ratio,
       avg(days_since_last_return) AS avg_days_since_last_return,
       avg(item_repeat_return_ratio) AS avg_item_repeat_return_ratio,
       avg(return_acceleration) AS avg_return_acceleration,
       avg(avg_return_amount) AS avg_avg_return_amount,
       coalesce(sum(high_value_return_flag), 0) AS high_value_returns
FROM feat
