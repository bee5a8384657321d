WITH {{_model_data}}
SELECT count(*) AS total, count(*) FILTER (WHERE model_pred >= 0.5) AS flagged,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE model_pred >= 0.5) / count(*) ELSE 0.0 END
         AS flagged_percent,
       avg(model_pred) AS mean_probability
FROM md
