WITH {{_ledger}},
{{_base_features}}
SELECT * FROM base
