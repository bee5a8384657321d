WITH {{_upload}}
SELECT request_id, received_at, field, raw_value,
       CASE WHEN field = 'return_fraud' THEN 'bad_label' ELSE 'not_a_number' END AS reason
FROM parsed WHERE field IS NOT NULL
