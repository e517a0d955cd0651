WITH {{labelled_predictions}},
c AS (SELECT model_type, label, prediction, count(*) AS n FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
g AS (SELECT model_type, sum(n) AS rows, sum(n) FILTER (WHERE label = prediction) AS correct,
             bool_or(label = 1 OR prediction = 1) AS has1, max(label) AS maxl FROM c GROUP BY model_type),
k AS (SELECT g.model_type, g.rows, g.correct,
             coalesce(sum(c.n) FILTER (WHERE c.label = p.pos AND c.prediction = p.pos), 0) AS tp,
             coalesce(sum(c.n) FILTER (WHERE c.label <> p.pos AND c.prediction = p.pos), 0) AS fp,
             coalesce(sum(c.n) FILTER (WHERE c.label = p.pos AND c.prediction <> p.pos), 0) AS fn
      FROM g JOIN (SELECT model_type, CASE WHEN has1 THEN 1 ELSE maxl END AS pos FROM g) p USING (model_type)
      JOIN c USING (model_type) GROUP BY g.model_type, g.rows, g.correct),
bm AS (SELECT model_type, correct::DOUBLE / rows AS accuracy,
              CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM k),
bm2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM bm),
r AS (SELECT model_type, label, score FROM lp WHERE score IS NOT NULL),
pos AS (SELECT model_type, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM r GROUP BY model_type),
s AS (SELECT model_type, score, count(*) FILTER (WHERE label = 1) AS ps, count(*) FILTER (WHERE label <> 1) AS ns FROM r GROUP BY ALL),
cum AS (SELECT *, sum(ns) OVER (PARTITION BY model_type ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn FROM s),
a AS (SELECT model_type, sum(ps * (cn - ns / 2.0)) AS num FROM cum GROUP BY model_type),
auc AS (SELECT model_type, CASE WHEN p = 0 OR n = 0 THEN NULL ELSE num / (p::DOUBLE * n) END AS auc FROM pos JOIN a USING (model_type)),
st AS (SELECT model_type, avg(prediction_probability) AS mean_p, var_pop(prediction_probability) AS var_p,
              avg(CASE WHEN prediction_probability > 0.8 OR prediction_probability < 0.2 THEN 1.0 ELSE 0.0 END) AS hc,
              abs(avg(CASE WHEN prediction_probability > 0.5 THEN 1.0 ELSE 0.0 END) - 0.5) AS gap
       FROM prediction_log WHERE prediction_probability IS NOT NULL GROUP BY model_type),
rb AS (SELECT model_type, label, score,
             (CASE WHEN 0.1 < score THEN 1 ELSE 0 END + CASE WHEN 0.2 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.30000000000000004 < score THEN 1 ELSE 0 END + CASE WHEN 0.4 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.5 < score THEN 1 ELSE 0 END + CASE WHEN 0.6000000000000001 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.7000000000000001 < score THEN 1 ELSE 0 END + CASE WHEN 0.8 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.9 < score THEN 1 ELSE 0 END) AS bin FROM r),
b AS (SELECT model_type, bin, avg(score) AS ms, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS pss FROM rb GROUP BY ALL),
ce AS (SELECT model_type, avg(abs(pss - ms)) AS calibration_error FROM b GROUP BY model_type),
stab AS (SELECT model_type, ((gap < 0.30)::INT + (hc > 0.70)::INT + (var_p < 0.30)::INT
                            + (mean_p > 0.30 AND mean_p < 0.70)::INT) / 4.0 AS stability_score FROM st),
m AS (SELECT DISTINCT model_type FROM prediction_log),
j AS (SELECT m.model_type, bm2.accuracy, bm2.precision, bm2.recall, bm2.f1, auc.auc, stab.stability_score,
             1 - ce.calibration_error AS calibration_quality
      FROM m LEFT JOIN bm2 USING (model_type) LEFT JOIN auc USING (model_type) LEFT JOIN stab USING (model_type)
      LEFT JOIN ce USING (model_type)),
o AS (SELECT *, (coalesce(accuracy, 0) + coalesce(precision, 0) + coalesce(recall, 0) + coalesce(f1, 0) + coalesce(auc, 0))
               / nullif((accuracy IS NOT NULL)::INT + (precision IS NOT NULL)::INT + (recall IS NOT NULL)::INT
                        + (f1 IS NOT NULL)::INT + (auc IS NOT NULL)::INT, 0) AS overall FROM j)
SELECT model_type, accuracy, precision, recall, f1, auc, stability_score, calibration_quality, overall,
       CASE WHEN stability_score IS NULL THEN 'grey' WHEN stability_score > 0.8 THEN 'green' WHEN stability_score > 0.6 THEN 'yellow' ELSE 'red' END AS stability_band,
       CASE WHEN calibration_quality IS NULL THEN 'grey' WHEN calibration_quality > 0.8 THEN 'green' WHEN calibration_quality > 0.6 THEN 'yellow' ELSE 'red' END AS calibration_band,
       CASE WHEN overall IS NULL THEN 'grey' WHEN overall > 0.8 THEN 'green' WHEN overall > 0.6 THEN 'yellow' ELSE 'red' END AS overall_band
FROM o
