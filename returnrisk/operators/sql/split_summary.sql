WITH c AS (SELECT return_fraud, count(*) AS n FROM model_data GROUP BY return_fraud),
s AS (
  SELECT 'train' AS split, 1 AS o, sum(n - (n + 4) // 5) AS rows, sum(CASE WHEN return_fraud = 1 THEN n - (n + 4) // 5 ELSE 0 END) AS frauds FROM c
  UNION ALL
  SELECT 'test', 2, sum((n + 4) // 5), sum(CASE WHEN return_fraud = 1 THEN (n + 4) // 5 ELSE 0 END) FROM c
)
SELECT split, rows, frauds, frauds::DOUBLE / nullif(rows, 0) AS fraud_rate FROM s ORDER BY o
