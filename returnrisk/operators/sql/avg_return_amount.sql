WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT retailer_id, transaction_id, item_id, amt_ret, num_true_ret, avg_return_amount FROM feat
