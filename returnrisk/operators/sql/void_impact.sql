WITH {{_ledger}}, {{_history}}, {{_model_data}}, {{_features}}
SELECT avg(num_ret) AS avg_num_ret, avg(num_true_ret) AS avg_num_true_ret,
       avg(num_ret - num_true_ret) AS avg_difference,
       (SELECT avg(CASE WHEN is_true_return THEN 0.0 ELSE 1.0 END) FROM qv WHERE is_true_return IS NOT NULL) AS void_share
FROM feat
