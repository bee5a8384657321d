WITH {{_records}}
SELECT * FROM recs
