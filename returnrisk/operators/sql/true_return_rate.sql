WITH {{_records}}
SELECT retailer_id, transaction_id, item_id, num_true_ret / nullif(num_pur, 0) AS true_return_rate FROM recs
