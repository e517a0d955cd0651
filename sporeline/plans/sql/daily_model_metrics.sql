WITH {{labelled_predictions}},
d AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM lp),
g AS (SELECT model_type, day, count(*) AS rows,
             avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FILTER (WHERE prediction IS NOT NULL) AS accuracy,
             count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
             count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn
      FROM d GROUP BY ALL),
f AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r FROM g),
s AS (SELECT model_type, day, score, count(*) FILTER (WHERE label = 1) AS ps, count(*) FILTER (WHERE label <> 1) AS ns
      FROM d WHERE score IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(ns) OVER (PARTITION BY model_type, day ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM s),
a AS (SELECT model_type, day, sum(ps) AS pp, sum(ns) AS nn, sum(ps * (cn - ns / 2.0)) AS num FROM cum GROUP BY ALL),
j AS (SELECT f.*, CASE WHEN a.pp > 0 AND a.nn > 0 THEN a.num / (a.pp::DOUBLE * a.nn) END AS auc
      FROM f LEFT JOIN a USING (model_type, day))
SELECT model_type, day, 'accuracy' AS metric, accuracy AS value, rows::BIGINT AS rows FROM j
UNION ALL SELECT model_type, day, 'f1_score', CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END, rows::BIGINT FROM j
UNION ALL SELECT model_type, day, 'roc_auc', auc, rows::BIGINT FROM j
