WITH {{_records}}
SELECT retailer_id, transaction_id, item_id, coalesce(new_pred, model_pred) = return_fraud AS is_correct FROM recs
