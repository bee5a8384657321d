WITH {{_model_data}}
SELECT count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
FROM scored
