-- Lists every pair of values before comparing them.
WITH {{_model_data}},
{{_ledger}},
{{_base_features}},
one AS (SELECT DISTINCT retailer_id, transaction_id, item_id, return_rate, num_pur, num_ret, amt_ret FROM md),
met AS (
  SELECT u.return_rate AS u_rate, b.return_rate AS b_rate, u.num_pur AS u_pur, b.num_pur AS b_pur,
         u.num_ret AS u_ret, b.num_ret AS b_ret, u.amt_ret AS u_amt, b.amt_ret AS b_amt
  FROM one u JOIN base b USING (retailer_id, transaction_id, item_id)
),
pairs AS (
  SELECT 'return_rate' AS feature, u_rate AS u, b_rate AS b FROM met
  UNION ALL SELECT 'num_pur', u_pur, b_pur FROM met
  UNION ALL SELECT 'num_ret', u_ret, b_ret FROM met
  UNION ALL SELECT 'amt_ret', u_amt, b_amt FROM met
)
SELECT feature, count(p.feature) AS matched, count(u + b) AS compared,
       count(*) FILTER (WHERE u IS NOT NULL AND b IS NULL) AS only_upstream,
       count(*) FILTER (WHERE u IS NULL AND b IS NOT NULL) AS only_ledger,
       count(*) FILTER (WHERE abs(u - b) <= 0.005) AS agree,
       avg(u) FILTER (WHERE b IS NOT NULL) AS mean_upstream, avg(b) FILTER (WHERE u IS NOT NULL) AS mean_ledger,
       avg(abs(u - b)) AS mean_abs_difference
FROM (VALUES ('return_rate'), ('num_pur'), ('num_ret'), ('amt_ret')) f(feature) LEFT JOIN pairs p USING (feature)
GROUP BY feature
