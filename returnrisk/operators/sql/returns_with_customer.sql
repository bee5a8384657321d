WITH {{_ledger}}
SELECT retailer_id, transaction_id, item_id, return_time, customer_id FROM rc
