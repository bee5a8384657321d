WITH {{_model_data}},
s AS (SELECT DISTINCT score FROM scored),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM scored)
SELECT 'Infinity'::DOUBLE AS threshold,
       CASE WHEN (SELECT n FROM tot) > 0 THEN 0.0 END AS fpr,
       CASE WHEN (SELECT p FROM tot) > 0 THEN 0.0 END AS tpr
UNION ALL
SELECT s.score AS threshold,
       (SELECT count(*) FROM scored x WHERE x.label = 0 AND x.score >= s.score)::DOUBLE / nullif((SELECT n FROM tot), 0),
       (SELECT count(*) FROM scored x WHERE x.label = 1 AND x.score >= s.score)::DOUBLE / nullif((SELECT p FROM tot), 0)
FROM s
