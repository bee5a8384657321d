WITH cols AS (SELECT list(column_name) AS names FROM (DESCRIBE score_requests))
SELECT list_filter(
         ['return_rate', 'num_pur', 'num_ret', 'amt_ret', 'amount', 'num_true_ret', 'return_to_purchase_ratio',
          'days_since_last_return', 'item_repeat_return_ratio', 'return_acceleration', 'avg_return_amount',
          'high_value_return_flag'],
         lambda f: NOT list_contains(names, f)) AS missing,
       list_contains(names, 'return_fraud') AS has_labels
FROM cols
