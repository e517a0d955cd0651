WITH {{labelled_predictions}},
st AS (SELECT model_type, avg(prediction_probability) AS mean_p, var_pop(prediction_probability) AS var_p,
              avg(CASE WHEN prediction_probability > 0.8 OR prediction_probability < 0.2 THEN 1.0 ELSE 0.0 END) AS hc,
              abs(avg(CASE WHEN prediction_probability > 0.5 THEN 1.0 ELSE 0.0 END) - 0.5) AS gap
       FROM prediction_log WHERE prediction_probability IS NOT NULL GROUP BY model_type),
r AS (SELECT model_type, label, score,
             (CASE WHEN 0.1 < score THEN 1 ELSE 0 END + CASE WHEN 0.2 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.30000000000000004 < score THEN 1 ELSE 0 END + CASE WHEN 0.4 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.5 < score THEN 1 ELSE 0 END + CASE WHEN 0.6000000000000001 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.7000000000000001 < score THEN 1 ELSE 0 END + CASE WHEN 0.8 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.9 < score THEN 1 ELSE 0 END) AS bin
      FROM lp WHERE score IS NOT NULL),
b AS (SELECT model_type, bin, avg(score) AS ms, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS ps FROM r GROUP BY ALL),
ce AS (SELECT model_type, avg(abs(ps - ms)) AS calibration_error FROM b GROUP BY model_type),
chk AS (SELECT st.model_type, gap < 0.30 AS balanced, hc > 0.70 AS confident, var_p < 0.30 AS stable_variance,
               (mean_p > 0.30 AND mean_p < 0.70) AS reasonable, ce.calibration_error
        FROM st LEFT JOIN ce USING (model_type))
SELECT model_type, balanced, confident, stable_variance, reasonable,
       (balanced::INT + confident::INT + stable_variance::INT + reasonable::INT) / 4.0 AS stability_score,
       calibration_error,
       (balanced::INT + confident::INT + stable_variance::INT + reasonable::INT) / 4.0 > 0.70
         AND (calibration_error IS NULL OR calibration_error < 0.10) AS ready
FROM chk
