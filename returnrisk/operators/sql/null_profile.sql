SELECT column_name, data_type, missing, rows FROM (VALUES
  ('retailer_id', 'string', (SELECT count(*) FILTER (WHERE retailer_id IS NULL) FROM model_data), 0),
  ('transaction_id', 'bigint', (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM model_data), 1),
  ('item_id', 'bigint', (SELECT count(*) FILTER (WHERE item_id IS NULL) FROM model_data), 2),
  ('return_fraud', 'int', (SELECT count(*) FILTER (WHERE return_fraud IS NULL) FROM model_data), 3),
  ('model_pred', 'double', (SELECT count(*) FILTER (WHERE model_pred IS NULL OR isnan(model_pred)) FROM model_data), 4),
  ('return_rate', 'double', (SELECT count(*) FILTER (WHERE return_rate IS NULL OR isnan(return_rate)) FROM model_data), 5),
  ('num_pur', 'double', (SELECT count(*) FILTER (WHERE num_pur IS NULL OR isnan(num_pur)) FROM model_data), 6),
  ('num_ret', 'double', (SELECT count(*) FILTER (WHERE num_ret IS NULL OR isnan(num_ret)) FROM model_data), 7),
  ('amt_ret', 'double', (SELECT count(*) FILTER (WHERE amt_ret IS NULL OR isnan(amt_ret)) FROM model_data), 8),
  ('amount', 'double', (SELECT count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM model_data), 9)
) v(column_name, data_type, missing, pos)
CROSS JOIN (SELECT count(*) AS rows FROM model_data) r
ORDER BY pos
