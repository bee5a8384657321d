WITH {{_ledger}}
SELECT retailer_id, transaction_id, item_id, orig_transaction_id, purchase_found, purchase_time FROM links
