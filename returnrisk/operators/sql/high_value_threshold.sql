WITH {{_model_data}}
SELECT (SELECT count(*) FROM md) AS n, cutoff FROM cut
