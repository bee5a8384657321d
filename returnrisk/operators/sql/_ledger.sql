rr AS (
  SELECT DISTINCT retailer_id, transaction_id, item_id, transaction_time AS return_time, orig_transaction_id
  FROM transactions WHERE sale = 'N'
),
pt AS (
  SELECT retailer_id, transaction_id,
         CASE WHEN bool_or(transaction_time IS NULL) THEN NULL ELSE min(transaction_time) END AS purchase_time
  FROM transactions WHERE sale = 'Y' GROUP BY retailer_id, transaction_id
),
links AS (
  SELECT rr.*, pt.transaction_id IS NOT NULL AS purchase_found, pt.purchase_time
  FROM rr LEFT JOIN pt ON rr.retailer_id = pt.retailer_id AND rr.orig_transaction_id = pt.transaction_id
),
qv AS (
  SELECT retailer_id, transaction_id, item_id, return_time, purchase_time,
         date_diff('second', purchase_time, return_time) AS gap_seconds,
         CASE WHEN purchase_time IS NULL THEN TRUE
              ELSE epoch_us(return_time) - epoch_us(purchase_time) >= 300000000 END AS is_true_return
  FROM links
),
tc AS (
  SELECT retailer_id, transaction_id, min(customer_id) AS customer_id
  FROM customers WHERE customer_id IS NOT NULL
  GROUP BY retailer_id, transaction_id HAVING min(customer_id) = max(customer_id)
),
rc AS (
  SELECT q.retailer_id, q.transaction_id, q.item_id, q.return_time, q.is_true_return, tc.customer_id
  FROM qv q JOIN tc USING (retailer_id, transaction_id)
)
