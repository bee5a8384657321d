WITH {{_records}},
n AS (SELECT *, 150.0::DOUBLE * tp - 50.0::DOUBLE * fp AS net FROM mm),
b AS (SELECT net AS bn, f1 AS bf, recall AS br FROM n WHERE model = 'model_pred')
SELECT model, tp, fp, net, f1, recall,
       CASE WHEN model = 'model_pred' THEN 0.0 ELSE net / nullif(bn, 0) - 1 END AS net_lift,
       CASE WHEN model = 'model_pred' THEN 0.0 ELSE f1 / nullif(bf, 0) - 1 END AS f1_lift,
       CASE WHEN model = 'model_pred' THEN 0.0 ELSE recall / nullif(br, 0) - 1 END AS recall_lift
FROM n, b ORDER BY o
