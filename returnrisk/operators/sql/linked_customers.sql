-- Follows every link from every account.
WITH RECURSIVE {{_ledger}},
{{_model_data}},
bridge AS (SELECT DISTINCT retailer_id, transaction_id, customer_id FROM customers WHERE customer_id IS NOT NULL),
ties AS (
  SELECT DISTINCT a.retailer_id, a.customer_id AS a, b.customer_id AS b
  FROM bridge a JOIN bridge b USING (retailer_id, transaction_id) WHERE a.customer_id <> b.customer_id
),
reached AS (
  SELECT retailer_id, a, b FROM ties
  UNION
  SELECT r.retailer_id, r.a, l.b FROM reached r JOIN ties l ON r.retailer_id = l.retailer_id AND r.b = l.a
),
members AS (SELECT retailer_id, a AS customer_id, least(a, min(b)) AS group_id FROM reached GROUP BY retailer_id, a),
sizes AS (SELECT retailer_id, group_id, count(*) AS accounts FROM members GROUP BY ALL),
owners AS (SELECT DISTINCT retailer_id, transaction_id, group_id FROM bridge JOIN members USING (retailer_id, customer_id)),
frauds AS (SELECT DISTINCT retailer_id, transaction_id, item_id FROM md WHERE return_fraud = 1),
totals AS (
  SELECT q.retailer_id, group_id, count(*) AS num_ret, count(*) FILTER (WHERE is_true_return) AS num_true_ret, count(f.item_id) AS frauds
  FROM qv q JOIN owners USING (retailer_id, transaction_id) LEFT JOIN frauds f USING (retailer_id, transaction_id, item_id)
  GROUP BY ALL
)
SELECT retailer_id, customer_id, group_id, accounts, coalesce(num_ret, 0), coalesce(num_true_ret, 0), coalesce(frauds, 0)
FROM members JOIN sizes USING (retailer_id, group_id) LEFT JOIN totals USING (retailer_id, group_id)
