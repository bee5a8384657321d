feat AS (
  SELECT md.*, coalesce(h.num_true_ret, 0) AS num_true_ret, h.days_since_last_return,
         h.item_repeat_return_ratio, h.return_acceleration,
         CASE WHEN md.num_pur > 0 THEN coalesce(h.num_true_ret, 0) / md.num_pur END AS return_to_purchase_ratio,
         CASE WHEN coalesce(h.num_true_ret, 0) > 0 THEN md.amt_ret / coalesce(h.num_true_ret, 0) END AS avg_return_amount,
         CASE WHEN md.amount >= (SELECT cutoff FROM cut) THEN 1 ELSE 0 END AS high_value_return_flag
  FROM md LEFT JOIN hist h USING (retailer_id, transaction_id, item_id)
)
