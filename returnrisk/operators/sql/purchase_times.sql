WITH {{_ledger}}
SELECT retailer_id, transaction_id, purchase_time FROM pt
