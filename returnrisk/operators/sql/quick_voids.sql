WITH {{_ledger}}
SELECT retailer_id, transaction_id, item_id, return_time, purchase_time, gap_seconds, is_true_return FROM qv
