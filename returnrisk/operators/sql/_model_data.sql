md AS (
  SELECT retailer_id, transaction_id, item_id, return_fraud,
         CASE WHEN isnan(model_pred) THEN NULL ELSE model_pred END AS model_pred,
         CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END AS return_rate,
         CASE WHEN isnan(num_pur) THEN NULL ELSE num_pur END AS num_pur,
         CASE WHEN isnan(num_ret) THEN NULL ELSE num_ret END AS num_ret,
         CASE WHEN isnan(amt_ret) THEN NULL ELSE amt_ret END AS amt_ret,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM model_data
),
cut AS (
  SELECT CASE WHEN (SELECT count(*) FROM md) = 0 THEN 0.0 ELSE (
    SELECT amount FROM (SELECT amount, row_number() OVER (ORDER BY amount DESC NULLS LAST) AS rn FROM md)
    WHERE rn = (SELECT count(*) // 10 + 1 FROM md)) END AS cutoff
),
scored AS (
  SELECT retailer_id, return_fraud AS label, model_pred AS score FROM md WHERE model_pred IS NOT NULL
)
