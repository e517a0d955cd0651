WITH {{labelled_predictions}},
r AS (SELECT model_type, label, score FROM lp WHERE score IS NOT NULL),
pos AS (SELECT model_type, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
        FROM r GROUP BY model_type),
s AS (SELECT model_type, score, count(*) FILTER (WHERE label = 1) AS ps, count(*) FILTER (WHERE label <> 1) AS ns
      FROM r GROUP BY ALL),
cum AS (SELECT *, sum(ns) OVER (PARTITION BY model_type ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
        FROM s),
a AS (SELECT model_type, sum(ps * (cn - ns / 2.0)) AS num FROM cum GROUP BY model_type)
SELECT model_type, p::BIGINT AS positives, n::BIGINT AS negatives,
       CASE WHEN p = 0 OR n = 0 THEN NULL ELSE num / (p::DOUBLE * n) END AS auc
FROM pos JOIN a USING (model_type)
