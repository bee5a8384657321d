WITH {{_model_data}}
SELECT retailer_id, transaction_id, item_id, amount,
       CASE WHEN amount >= (SELECT cutoff FROM cut) THEN 1 ELSE 0 END AS high_value_return_flag
FROM md
