WITH s AS (
  SELECT model_type, count(*) AS n, avg(prediction_probability) AS mean_p, var_pop(prediction_probability) AS var_p,
         avg(CASE WHEN prediction_probability > 0.8 OR prediction_probability < 0.2 THEN 1.0 ELSE 0.0 END) AS high_conf_share,
         avg(CASE WHEN prediction_probability > 0.5 THEN 1.0 ELSE 0.0 END) AS positive_rate
  FROM prediction_log WHERE prediction_probability IS NOT NULL GROUP BY model_type)
SELECT model_type, n::BIGINT AS n, mean_p, var_p, high_conf_share, positive_rate,
       positive_rate * (1 - positive_rate) AS positive_rate_var, abs(positive_rate - 0.5) AS balance_gap
FROM s
