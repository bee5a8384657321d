WITH {{_model_data}},
b AS (SELECT i::INTEGER AS bin, (i - 1) / 50.0 AS lo, i / 50.0 AS hi FROM range(1, 51) t(i))
SELECT b.bin, b.lo, b.hi,
       count(s.score) AS n
FROM b LEFT JOIN scored s
  ON s.score >= b.lo AND (s.score < b.hi OR (b.bin = 50 AND s.score <= 1.0))
GROUP BY b.bin, b.lo, b.hi ORDER BY b.bin
