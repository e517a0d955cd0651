WITH {{labelled_predictions}},
d AS (SELECT model_type, created_at::DATE AS day, count(*) AS rows, sum((prediction = label)::INTEGER) AS correct
      FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
w AS (SELECT d.*, (SELECT sum(b.correct)::DOUBLE / sum(b.rows) FROM d b
                   WHERE b.model_type = d.model_type AND b.day < d.day AND b.day >= d.day - 7) AS baseline FROM d)
SELECT model_type, day, rows, correct::DOUBLE / rows AS accuracy, baseline,
       coalesce(baseline - correct::DOUBLE / rows > 0.05, false) AS alert
FROM w
