pairs AS (
  SELECT c.retailer_id, c.transaction_id, c.item_id, p.transaction_id AS ptx, p.item_id AS pitem,
         (epoch_us(c.return_time) - epoch_us(p.return_time)) / 86400000000.0 AS age
  FROM rc c JOIN rc p ON c.retailer_id = p.retailer_id AND c.customer_id = p.customer_id
  WHERE p.is_true_return AND c.return_time IS NOT NULL AND p.return_time IS NOT NULL
    AND epoch_us(c.return_time) - epoch_us(p.return_time) > 0
    AND epoch_us(c.return_time) - epoch_us(p.return_time) <= 31536000000000
),
hist AS (
  SELECT rr.retailer_id, rr.transaction_id, rr.item_id,
         count(DISTINCT (ptx, pitem)) FILTER (WHERE ptx IS NOT NULL) AS num_true_ret,
         max(age) AS days_since_last_return,
         min(age) AS days_since_latest_return,
         count(DISTINCT ptx) FILTER (WHERE pitem = rr.item_id)::DOUBLE / nullif(count(DISTINCT ptx), 0)
           AS item_repeat_return_ratio,
         count(DISTINCT ptx) FILTER (WHERE age <= 90)::DOUBLE
           / nullif(count(DISTINCT ptx) FILTER (WHERE age > 90), 0) - 1 AS return_acceleration
  FROM rr LEFT JOIN pairs p USING (retailer_id, transaction_id, item_id)
  GROUP BY rr.retailer_id, rr.transaction_id, rr.item_id
)
