SELECT id, CASE WHEN prediction_probability > 0.5 THEN 1 ELSE 0 END AS pred,
       CASE WHEN prediction_probability > 0.5 THEN 'Poisonous' ELSE 'Edible' END AS label,
       prediction_probability AS probability, coalesce(model_type, 'unknown') AS model_type, created_at,
       coalesce((CASE WHEN prediction_probability > 0.5 THEN 'Poisonous' ELSE 'Edible' END) = prediction_label, false) AS agrees
FROM prediction_log WHERE prediction_probability IS NOT NULL
