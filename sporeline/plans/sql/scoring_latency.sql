WITH b AS (SELECT DISTINCT ON (batch_id) batch_id, endpoint, received_at FROM scoring_batches),
f AS (SELECT batch_id, item_index, min(created_at) AS scored FROM request_predictions WHERE item_index IS NOT NULL GROUP BY ALL),
d AS (SELECT batch_id, max(scored) AS done FROM f GROUP BY batch_id),
s AS (SELECT endpoint, received_at::DATE AS day, (epoch_us(done) - epoch_us(received_at)) / 1e6 AS seconds FROM b LEFT JOIN d USING (batch_id))
SELECT endpoint, day, count(*) AS requests, count(*) - count(seconds) AS unanswered, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM s GROUP BY ALL
