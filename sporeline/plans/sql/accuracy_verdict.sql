WITH {{labelled_predictions}},
a AS (SELECT model_type, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM lp WHERE prediction IS NOT NULL GROUP BY model_type),
m AS (SELECT DISTINCT model_type FROM prediction_log)
SELECT m.model_type, coalesce(a.accuracy, 0.0) AS accuracy, coalesce(a.accuracy, 0.0) > 0.8 AS passed,
       CASE WHEN coalesce(a.accuracy, 0.0) > 0.9 THEN 'Deploy' ELSE 'Review' END AS recommendation
FROM m LEFT JOIN a USING (model_type)
