WITH {{_ledger}},
lc AS (
  SELECT DISTINCT t.retailer_id, t.transaction_id, t.item_id, t.sale, t.transaction_time, tc.customer_id
  FROM transactions t JOIN tc USING (retailer_id, transaction_id)
  WHERE t.transaction_time IS NOT NULL
),
tr AS (SELECT * FROM rc WHERE is_true_return AND return_time IS NOT NULL)
SELECT l.retailer_id, l.transaction_id, l.item_id, l.sale, l.customer_id,
       count(DISTINCT (tr.transaction_id, tr.item_id)) FILTER (WHERE tr.transaction_id IS NOT NULL) AS num_true_ret
FROM lc l LEFT JOIN tr ON l.retailer_id = tr.retailer_id AND l.customer_id = tr.customer_id
  AND epoch_us(l.transaction_time) - epoch_us(tr.return_time) BETWEEN 0 AND 31536000000000
GROUP BY l.retailer_id, l.transaction_id, l.item_id, l.sale, l.customer_id
