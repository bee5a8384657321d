SELECT return_fraud, count(*) AS rows, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM model_data GROUP BY return_fraud ORDER BY return_fraud
