WITH {{labelled_predictions}},
a AS (SELECT model_type, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS rows
      FROM lp WHERE prediction IS NOT NULL GROUP BY model_type),
c AS (SELECT * FROM (VALUES ('xgboost', 1), ('logistic_regression', 2), ('decision_tree', 3), ('unknown', 4)) v(model_type, position))
SELECT model_type, position::INTEGER AS position, accuracy, rows::BIGINT AS rows
FROM a JOIN c USING (model_type) ORDER BY accuracy DESC, position LIMIT 1
