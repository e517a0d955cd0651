SELECT model_type, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS predictions,
       count(*) FILTER (WHERE prediction_label = 'Poisonous')::BIGINT AS poisonous,
       count(*) FILTER (WHERE prediction_label = 'Poisonous')::DOUBLE / count(*) AS positive_share,
       avg(prediction_probability) AS mean_probability
FROM prediction_log GROUP BY ALL
