WITH {{labelled_predictions}},
r AS (SELECT model_type, label, score FROM lp WHERE score IS NOT NULL),
tot AS (SELECT model_type, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
        FROM r GROUP BY model_type HAVING p > 0 AND n > 0),
s AS (SELECT model_type, score, count(*) FILTER (WHERE label = 1) AS ps, count(*) FILTER (WHERE label <> 1) AS ns
      FROM r GROUP BY ALL),
cum AS (SELECT *, sum(ps) OVER w AS cp, sum(ns) OVER w AS cn FROM s
        WINDOW w AS (PARTITION BY model_type ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_type, 'Infinity'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot
UNION ALL
SELECT model_type, score AS threshold, cn::DOUBLE / n AS fpr, cp::DOUBLE / p AS tpr FROM cum JOIN tot USING (model_type)
