WITH {{_ledger}}, {{_history}}
SELECT retailer_id, transaction_id, item_id, item_repeat_return_ratio FROM hist
