WITH {{labelled_predictions}},
c AS (SELECT model_type, label, prediction, count(*) AS n FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
classes AS (SELECT DISTINCT model_type, label AS k FROM c UNION SELECT DISTINCT model_type, prediction FROM c),
s AS (SELECT cl.model_type, cl.k,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.label = cl.k AND c.prediction = cl.k), 0) AS tp,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.prediction = cl.k), 0) AS predicted,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.label = cl.k), 0) AS support
      FROM classes cl),
r AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS p,
             CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS r FROM s),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM r),
t AS (SELECT model_type, sum(support) AS rows, sum(tp)::DOUBLE / sum(support) AS acc,
             avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
             sum(p * support) / sum(support) AS wp, sum(r * support) / sum(support) AS wr,
             sum(f1 * support) / sum(support) AS wf
      FROM f GROUP BY model_type)
SELECT model_type, k::VARCHAR AS row_label, p AS precision, r AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT model_type, 'accuracy', acc, acc, acc, rows::BIGINT FROM t
UNION ALL SELECT model_type, 'macro avg', mp, mr, mf, rows::BIGINT FROM t
UNION ALL SELECT model_type, 'weighted avg', wp, wr, wf, rows::BIGINT FROM t
