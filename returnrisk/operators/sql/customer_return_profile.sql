-- Counts over each customer's distinct ledger rows, with plain distinct counts.
WITH {{_model_data}},
{{_ledger}},
rows AS (SELECT DISTINCT t.*, customer_id FROM transactions t JOIN tc USING (retailer_id, transaction_id)),
labels AS (
  SELECT retailer_id, transaction_id, item_id, max(return_fraud) AS return_fraud, max(model_pred) AS model_pred FROM md GROUP BY ALL
),
money AS (
  SELECT retailer_id, customer_id,
         count(*) FILTER (WHERE sale = 'Y') AS num_pur, count(*) FILTER (WHERE sale = 'N') AS num_ret,
         coalesce(sum(amount) FILTER (WHERE sale = 'Y' AND NOT isnan(amount)), 0) AS amt_pur,
         coalesce(sum(amount) FILTER (WHERE sale = 'N' AND NOT isnan(amount)), 0) AS amt_ret,
         max(transaction_time) FILTER (WHERE sale = 'N') AS last_return
  FROM rows GROUP BY ALL
),
judged AS (
  SELECT retailer_id, customer_id, count(*) FILTER (WHERE NOT is_true_return) AS num_voids,
         count(*) FILTER (WHERE is_true_return) AS num_true_ret,
         count(*) FILTER (WHERE return_fraud = 1) AS frauds, max(model_pred) AS max_score
  FROM rc LEFT JOIN labels USING (retailer_id, transaction_id, item_id) GROUP BY ALL
),
again AS (
  SELECT retailer_id, customer_id, count(*) AS repeat_items FROM (
    SELECT retailer_id, customer_id, item_id FROM rc WHERE is_true_return
    GROUP BY ALL HAVING count(DISTINCT transaction_id) >= 2
  ) GROUP BY ALL
)
SELECT retailer_id, customer_id, num_pur, num_ret, num_voids, num_true_ret, coalesce(repeat_items, 0) AS repeat_items,
       amt_pur, amt_ret, CASE WHEN amt_pur <> 0 THEN amt_ret / amt_pur END AS return_rate, last_return, frauds, max_score
FROM money JOIN judged USING (retailer_id, customer_id) LEFT JOIN again USING (retailer_id, customer_id)
WHERE num_ret > 0
