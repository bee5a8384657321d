WITH {{_model_data}},
cm AS (
  SELECT CASE WHEN (SELECT count(*) FROM md) = 0 THEN 0.0 ELSE (
    SELECT a FROM (SELECT abs(amount) AS a, row_number() OVER (ORDER BY abs(amount) DESC NULLS LAST) AS rn FROM md)
    WHERE rn = (SELECT count(*) // 10 + 1 FROM md)) END AS cutoff
)
SELECT (SELECT count(*) FROM md) AS n, cutoff FROM cm
