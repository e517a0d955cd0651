WITH m AS (
  SELECT model_type, count(*) AS total,
         count(*) FILTER (WHERE prediction_label IS NOT NULL AND prediction_probability IS NOT NULL
                          AND prediction_probability >= 0 AND prediction_probability <= 1) AS successful
  FROM prediction_log GROUP BY model_type),
a AS (SELECT model_type, total, successful FROM m UNION ALL SELECT 'ALL', sum(total), sum(successful) FROM m)
SELECT model_type, total::BIGINT AS total, successful::BIGINT AS successful, (total - successful)::BIGINT AS failed,
       successful::DOUBLE / total AS success_rate
FROM a
