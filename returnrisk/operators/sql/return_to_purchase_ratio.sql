WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT retailer_id, transaction_id, item_id, num_true_ret, num_pur, return_to_purchase_ratio FROM feat
