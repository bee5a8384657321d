WITH {{_ledger}},
d AS (SELECT DISTINCT * FROM transactions),
txn AS (
  SELECT retailer_id, transaction_id, count(DISTINCT transaction_time) AS times FROM d GROUP BY retailer_id, transaction_id
),
br AS (
  SELECT retailer_id, transaction_id, count(DISTINCT customer_id) AS ids
  FROM customers WHERE customer_id IS NOT NULL GROUP BY retailer_id, transaction_id
),
tb AS (SELECT txn.*, coalesce(br.ids, 0) AS ids FROM txn LEFT JOIN br USING (retailer_id, transaction_id))
SELECT * FROM (VALUES
  ('repeated_rows', (SELECT count(*) FROM transactions) - (SELECT count(*) FROM d), (SELECT count(*) FROM transactions)),
  ('key_conflicts', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT retailer_id, transaction_id, item_id, sale FROM d)), (SELECT count(*) FROM d)),
  ('null_time', (SELECT count(*) FROM d WHERE transaction_time IS NULL), (SELECT count(*) FROM d)),
  ('mixed_times', (SELECT count(*) FROM tb WHERE times >= 2), (SELECT count(*) FROM tb)),
  ('no_customer', (SELECT count(*) FROM tb WHERE ids = 0), (SELECT count(*) FROM tb)),
  ('several_customers', (SELECT count(*) FROM tb WHERE ids >= 2), (SELECT count(*) FROM tb)),
  ('dangling_links', (SELECT count(*) FROM links WHERE orig_transaction_id IS NOT NULL AND NOT purchase_found), (SELECT count(*) FROM links)),
  ('negative_gaps', (SELECT count(*) FROM qv WHERE gap_seconds < 0), (SELECT count(*) FROM qv))
) v("check", violations, checked)
