WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT retailer_id, transaction_id, item_id, days_since_last_return,
       CASE WHEN days_since_last_return IS NULL THEN 1 ELSE 0 END AS is_first_return
FROM feat
