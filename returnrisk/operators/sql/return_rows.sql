WITH {{_ledger}}
SELECT retailer_id, transaction_id, item_id, return_time, orig_transaction_id FROM rr
