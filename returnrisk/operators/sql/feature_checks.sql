WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE num_true_ret IS NULL) AS null_num_true_ret FROM feat
