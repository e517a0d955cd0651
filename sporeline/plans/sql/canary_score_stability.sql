WITH probe AS (SELECT min(id) AS record_id FROM labelled_records)
SELECT model_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n,
       count(prediction_probability)::BIGINT AS n_scored, min(prediction_probability) AS min_p,
       max(prediction_probability) AS max_p, max(prediction_probability) - min(prediction_probability) AS spread,
       count(DISTINCT prediction_label)::BIGINT AS labels
FROM prediction_log JOIN probe USING (record_id)
GROUP BY ALL
