WITH {{_ledger}}, {{_history}}
SELECT retailer_id, transaction_id, item_id, return_acceleration FROM hist
