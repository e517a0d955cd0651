WITH {{labelled_predictions}},
r AS (SELECT model_type, label, score,
             (CASE WHEN 0.1 < score THEN 1 ELSE 0 END + CASE WHEN 0.2 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.30000000000000004 < score THEN 1 ELSE 0 END + CASE WHEN 0.4 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.5 < score THEN 1 ELSE 0 END + CASE WHEN 0.6000000000000001 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.7000000000000001 < score THEN 1 ELSE 0 END + CASE WHEN 0.8 < score THEN 1 ELSE 0 END
            + CASE WHEN 0.9 < score THEN 1 ELSE 0 END) AS bin
      FROM lp WHERE score IS NOT NULL),
b AS (SELECT model_type, bin, count(*) AS rows, avg(score) AS mean_score,
             avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_share
      FROM r GROUP BY ALL)
SELECT model_type, bin::INTEGER AS bin, rows::BIGINT AS rows, mean_score, positive_share,
       avg(abs(positive_share - mean_score)) OVER (PARTITION BY model_type) AS calibration_error
FROM b
