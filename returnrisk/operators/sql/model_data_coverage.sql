WITH {{_ledger}},
mk AS (SELECT DISTINCT retailer_id, transaction_id, item_id FROM model_data),
lk AS (SELECT DISTINCT retailer_id, transaction_id, item_id FROM rr),
mt AS (SELECT count(*) AS model_keys FROM mk),
lt AS (SELECT count(*) AS ledger_keys FROM lk),
bt AS (SELECT count(*) AS matched_keys FROM mk JOIN lk USING (retailer_id, transaction_id, item_id))
SELECT (SELECT count(*) FROM model_data) AS model_rows,
       (SELECT count(*) FROM model_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM model_data)) AS repeated_model_rows,
       model_keys, ledger_keys, matched_keys, model_keys - matched_keys AS model_only, ledger_keys - matched_keys AS ledger_only
FROM mt, lt, bt
