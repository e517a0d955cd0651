WITH {{labelled_predictions}},
c AS (SELECT model_type, label, prediction, count(*) AS n FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
grid AS (SELECT m.model_type, a.label, b.prediction
         FROM (SELECT DISTINCT model_type FROM c) m, (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(prediction)),
full_grid AS (SELECT g.model_type, g.label, g.prediction, coalesce(c.n, 0) AS n
              FROM grid g LEFT JOIN c USING (model_type, label, prediction))
SELECT model_type, label::INTEGER AS label, prediction::INTEGER AS prediction, n::BIGINT AS n,
       n::DOUBLE / greatest(sum(n) OVER (PARTITION BY model_type, label), 1) AS row_share
FROM full_grid
