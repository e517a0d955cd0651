WITH {{labelled_predictions}},
h AS (SELECT lp.*, l.habitat FROM lp JOIN prediction_log l USING (id)),
c AS (SELECT model_type, habitat, label, prediction, count(*) AS n FROM h WHERE prediction IS NOT NULL GROUP BY ALL),
classes AS (SELECT DISTINCT model_type, habitat, label AS k FROM c UNION SELECT DISTINCT model_type, habitat, prediction FROM c),
s AS (SELECT cl.model_type, cl.habitat, cl.k,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.habitat IS NOT DISTINCT FROM cl.habitat AND c.label = cl.k AND c.prediction = cl.k), 0) AS tp,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.habitat IS NOT DISTINCT FROM cl.habitat AND c.prediction = cl.k), 0) AS predicted,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.habitat IS NOT DISTINCT FROM cl.habitat AND c.label = cl.k), 0) AS support
      FROM classes cl),
r AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS r FROM s),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM r)
SELECT model_type, habitat, sum(support)::BIGINT AS rows, sum(tp)::DOUBLE / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS precision_weighted, sum(r * support) / sum(support) AS recall_weighted,
       sum(f1 * support) / sum(support) AS f1_weighted
FROM f GROUP BY model_type, habitat
