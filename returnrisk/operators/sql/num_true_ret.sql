WITH {{_ledger}}, {{_history}}
SELECT retailer_id, transaction_id, item_id, num_true_ret FROM hist
