WITH {{_upload}}
SELECT 'return_rate' AS feature, 1 AS position, 0.0::DOUBLE AS lower, 1.0::DOUBLE AS upper, count(return_rate) AS checked, count(*) FILTER (WHERE return_rate IS NOT NULL AND (return_rate < 0.0 OR return_rate > 1.0)) AS violations FROM accepted
UNION ALL
SELECT 'num_pur' AS feature, 2 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(num_pur) AS checked, count(*) FILTER (WHERE num_pur IS NOT NULL AND (num_pur < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'num_ret' AS feature, 3 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(num_ret) AS checked, count(*) FILTER (WHERE num_ret IS NOT NULL AND (num_ret < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'amt_ret' AS feature, 4 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(amt_ret) AS checked, count(*) FILTER (WHERE amt_ret IS NOT NULL AND (amt_ret < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'amount' AS feature, 5 AS position, -3000.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(amount) AS checked, count(*) FILTER (WHERE amount IS NOT NULL AND (amount < -3000.0)) AS violations FROM accepted
UNION ALL
SELECT 'num_true_ret' AS feature, 6 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(num_true_ret) AS checked, count(*) FILTER (WHERE num_true_ret IS NOT NULL AND (num_true_ret < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'return_to_purchase_ratio' AS feature, 7 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(return_to_purchase_ratio) AS checked, count(*) FILTER (WHERE return_to_purchase_ratio IS NOT NULL AND (return_to_purchase_ratio < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'days_since_last_return' AS feature, 8 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(days_since_last_return) AS checked, count(*) FILTER (WHERE days_since_last_return IS NOT NULL AND (days_since_last_return < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'item_repeat_return_ratio' AS feature, 9 AS position, 0.0::DOUBLE AS lower, 1.0::DOUBLE AS upper, count(item_repeat_return_ratio) AS checked, count(*) FILTER (WHERE item_repeat_return_ratio IS NOT NULL AND (item_repeat_return_ratio < 0.0 OR item_repeat_return_ratio > 1.0)) AS violations FROM accepted
UNION ALL
SELECT 'return_acceleration' AS feature, 10 AS position, -10.0::DOUBLE AS lower, 10.0::DOUBLE AS upper, count(return_acceleration) AS checked, count(*) FILTER (WHERE return_acceleration IS NOT NULL AND (return_acceleration < -10.0 OR return_acceleration > 10.0)) AS violations FROM accepted
UNION ALL
SELECT 'avg_return_amount' AS feature, 11 AS position, 0.0::DOUBLE AS lower, NULL::DOUBLE AS upper, count(avg_return_amount) AS checked, count(*) FILTER (WHERE avg_return_amount IS NOT NULL AND (avg_return_amount < 0.0)) AS violations FROM accepted
UNION ALL
SELECT 'high_value_return_flag' AS feature, 12 AS position, 0.0::DOUBLE AS lower, 1.0::DOUBLE AS upper, count(high_value_return_flag) AS checked, count(*) FILTER (WHERE high_value_return_flag IS NOT NULL AND (high_value_return_flag NOT IN (0.0, 1.0))) AS violations FROM accepted
ORDER BY position
