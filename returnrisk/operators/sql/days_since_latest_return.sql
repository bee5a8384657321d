WITH {{_ledger}}, {{_history}}
SELECT retailer_id, transaction_id, item_id, days_since_latest_return FROM hist
