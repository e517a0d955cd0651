WITH {{labelled_predictions}},
c AS (SELECT model_type, label, prediction, count(*) AS n FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
g AS (SELECT model_type, sum(n) AS rows, sum(n) FILTER (WHERE label = prediction) AS correct,
             bool_or(label = 1 OR prediction = 1) AS has1, max(label) AS maxl
      FROM c GROUP BY model_type),
k AS (SELECT g.model_type, g.rows, g.correct,
             coalesce(sum(c.n) FILTER (WHERE c.label = p.pos AND c.prediction = p.pos), 0) AS tp,
             coalesce(sum(c.n) FILTER (WHERE c.label <> p.pos AND c.prediction = p.pos), 0) AS fp,
             coalesce(sum(c.n) FILTER (WHERE c.label = p.pos AND c.prediction <> p.pos), 0) AS fn
      FROM g JOIN (SELECT model_type, CASE WHEN has1 THEN 1 ELSE maxl END AS pos FROM g) p USING (model_type)
      JOIN c USING (model_type) GROUP BY g.model_type, g.rows, g.correct),
m AS (SELECT model_type, rows, correct::DOUBLE / rows AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
      FROM k)
SELECT model_type, rows::BIGINT AS rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
