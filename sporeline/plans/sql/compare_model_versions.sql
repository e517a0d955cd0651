WITH latest AS (
  SELECT model_name, version, metric, arg_max_null(value, (recorded_at, metric_id)) AS value
  FROM model_metrics GROUP BY ALL),
m AS (SELECT * FROM latest WHERE value IS NOT NULL)
SELECT a.model_name, a.version::INTEGER AS version_1, b.version::INTEGER AS version_2, a.metric,
       a.value AS value_v1, b.value AS value_v2, b.value - a.value AS difference,
       CASE WHEN a.value <> 0 THEN 100.0 * (b.value - a.value) / a.value
            WHEN b.value - a.value > 0 THEN 'Infinity'::DOUBLE
            WHEN b.value - a.value < 0 THEN '-Infinity'::DOUBLE ELSE 0.0 END AS percent_change,
       b.value - a.value > 0 AS improved
FROM m a JOIN m b ON a.model_name = b.model_name AND a.metric = b.metric AND b.version = a.version + 1
