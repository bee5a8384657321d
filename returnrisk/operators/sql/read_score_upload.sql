WITH {{_upload}}
SELECT request_id, received_at, retailer_id, transaction_id, item_id, return_time, return_rate, num_pur, num_ret, amt_ret, amount, num_true_ret, return_to_purchase_ratio, days_since_last_return, item_repeat_return_ratio, return_acceleration, avg_return_amount, high_value_return_flag, return_fraud FROM accepted
