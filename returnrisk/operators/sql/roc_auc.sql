WITH {{_model_data}},
pos AS (SELECT score FROM scored WHERE label = 1),
neg AS (SELECT score FROM scored WHERE label = 0),
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
  FROM pos p, neg n
)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT u FROM pairs) / ((SELECT count(*) FROM pos)::DOUBLE * (SELECT count(*) FROM neg)) END AS roc_auc,
       (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives
