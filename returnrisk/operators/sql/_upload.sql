raw AS (SELECT DISTINCT * FROM score_requests),
parsed AS (
  SELECT request_id, received_at, upper(regexp_replace(retailer_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS retailer_id,
         transaction_id, item_id, return_time,
         CASE WHEN (return_rate IS NULL OR lower(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS return_rate,
         CASE WHEN (num_pur IS NULL OR lower(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS num_pur,
         CASE WHEN (num_ret IS NULL OR lower(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS num_ret,
         CASE WHEN (amt_ret IS NULL OR lower(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS amt_ret,
         CASE WHEN (amount IS NULL OR lower(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS amount,
         CASE WHEN (num_true_ret IS NULL OR lower(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS num_true_ret,
         CASE WHEN (return_to_purchase_ratio IS NULL OR lower(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS return_to_purchase_ratio,
         CASE WHEN (days_since_last_return IS NULL OR lower(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS days_since_last_return,
         CASE WHEN (item_repeat_return_ratio IS NULL OR lower(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS item_repeat_return_ratio,
         CASE WHEN (return_acceleration IS NULL OR lower(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS return_acceleration,
         CASE WHEN (avg_return_amount IS NULL OR lower(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS avg_return_amount,
         CASE WHEN (high_value_return_flag IS NULL OR lower(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) THEN NULL ELSE TRY_CAST(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS high_value_return_flag,
         CASE WHEN return_fraud IS NULL THEN NULL WHEN regexp_replace(return_fraud, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') IN ('0', '1') THEN regexp_replace(return_fraud, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')::INTEGER END AS return_fraud,
         CASE WHEN NOT ((return_rate IS NULL OR lower(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'return_rate' WHEN NOT ((num_pur IS NULL OR lower(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'num_pur' WHEN NOT ((num_ret IS NULL OR lower(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'num_ret' WHEN NOT ((amt_ret IS NULL OR lower(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'amt_ret' WHEN NOT ((amount IS NULL OR lower(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'amount' WHEN NOT ((num_true_ret IS NULL OR lower(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'num_true_ret' WHEN NOT ((return_to_purchase_ratio IS NULL OR lower(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'return_to_purchase_ratio' WHEN NOT ((days_since_last_return IS NULL OR lower(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'days_since_last_return' WHEN NOT ((item_repeat_return_ratio IS NULL OR lower(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'item_repeat_return_ratio' WHEN NOT ((return_acceleration IS NULL OR lower(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'return_acceleration' WHEN NOT ((avg_return_amount IS NULL OR lower(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'avg_return_amount' WHEN NOT ((high_value_return_flag IS NULL OR lower(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN 'high_value_return_flag' WHEN NOT (return_fraud IS NULL OR regexp_replace(return_fraud, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') IN ('0', '1')) THEN 'return_fraud' END AS field,
         CASE WHEN NOT ((return_rate IS NULL OR lower(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_rate, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN return_rate WHEN NOT ((num_pur IS NULL OR lower(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_pur, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN num_pur WHEN NOT ((num_ret IS NULL OR lower(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN num_ret WHEN NOT ((amt_ret IS NULL OR lower(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amt_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN amt_ret WHEN NOT ((amount IS NULL OR lower(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN amount WHEN NOT ((num_true_ret IS NULL OR lower(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(num_true_ret, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN num_true_ret WHEN NOT ((return_to_purchase_ratio IS NULL OR lower(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_to_purchase_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN return_to_purchase_ratio WHEN NOT ((days_since_last_return IS NULL OR lower(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(days_since_last_return, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN days_since_last_return WHEN NOT ((item_repeat_return_ratio IS NULL OR lower(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(item_repeat_return_ratio, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN item_repeat_return_ratio WHEN NOT ((return_acceleration IS NULL OR lower(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(return_acceleration, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN return_acceleration WHEN NOT ((avg_return_amount IS NULL OR lower(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(avg_return_amount, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN avg_return_amount WHEN NOT ((high_value_return_flag IS NULL OR lower(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IN ('', 'nan', 'na', 'n/a', 'null', 'none')) OR (regexp_full_match(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(high_value_return_flag, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE)))) THEN high_value_return_flag WHEN NOT (return_fraud IS NULL OR regexp_replace(return_fraud, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') IN ('0', '1')) THEN return_fraud END AS raw_value
  FROM raw
),
accepted AS (SELECT * EXCLUDE (field, raw_value) FROM parsed WHERE field IS NULL)
