lc AS (
  SELECT DISTINCT t.retailer_id, t.transaction_id, t.item_id, t.sale, t.transaction_time, t.amount, tc.customer_id
  FROM transactions t JOIN tc USING (retailer_id, transaction_id)
  WHERE t.transaction_time IS NOT NULL
),
cur AS (SELECT * FROM lc WHERE sale = 'N'),
base AS (
  SELECT c.retailer_id, c.transaction_id, c.item_id,
         count(*) FILTER (WHERE w.sale = 'Y') AS num_pur,
         count(*) FILTER (WHERE w.sale = 'N') AS num_ret,
         coalesce(sum(round(w.amount * 100)::BIGINT) FILTER (WHERE w.sale = 'N'), 0) / 100.0 AS amt_ret,
         coalesce(sum(round(w.amount * 100)::BIGINT) FILTER (WHERE w.sale = 'N'), 0)::DOUBLE
           / nullif(coalesce(sum(round(w.amount * 100)::BIGINT) FILTER (WHERE w.sale = 'Y'), 0), 0) AS return_rate
  FROM cur c JOIN lc w ON c.retailer_id = w.retailer_id AND c.customer_id = w.customer_id
    AND epoch_us(c.transaction_time) - epoch_us(w.transaction_time) BETWEEN 0 AND 31536000000000
  GROUP BY c.retailer_id, c.transaction_id, c.item_id
)
