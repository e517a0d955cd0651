cur AS (
  SELECT id, arg_max_null(class_label, updated_at) AS class_label FROM labelled_records GROUP BY id
), truth AS (
  SELECT id AS record_id,
         CASE WHEN lower(trim(class_label)) IN ('p', 'poison', 'poisonous') THEN 1
              WHEN lower(trim(class_label)) IN ('e', 'edible') THEN 0 END AS label
  FROM cur
), lp AS (
  SELECT l.id, l.record_id, l.model_type, l.created_at, t.label,
         CASE WHEN lower(trim(l.prediction_label)) = 'poisonous' THEN 1
              WHEN lower(trim(l.prediction_label)) = 'edible' THEN 0
              WHEN l.prediction_probability IS NOT NULL THEN CASE WHEN l.prediction_probability > 0.5 THEN 1 ELSE 0 END
         END AS prediction,
         l.prediction_probability AS score
  FROM prediction_log l JOIN truth t ON l.record_id = t.record_id
  WHERE t.label IS NOT NULL
)
