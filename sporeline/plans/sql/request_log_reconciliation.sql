WITH b AS (SELECT DISTINCT ON (batch_id) batch_id, endpoint, body FROM scoring_batches ORDER BY batch_id),
v AS (SELECT * FROM b WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                       AND json_type(body::JSON, '$.items') = 'ARRAY'),
it AS (SELECT batch_id, endpoint, body, unnest(range(0, json_array_length(body::JSON, '$.items')::BIGINT)) AS item_index FROM v),
r AS (SELECT DISTINCT batch_id, item_index::INTEGER AS item_index FROM it),
l AS (SELECT batch_id, item_index, count(*) AS n, count(DISTINCT prediction_label) AS labels FROM request_predictions GROUP BY ALL)
SELECT coalesce(r.batch_id, l.batch_id) AS batch_id, coalesce(r.item_index, l.item_index) AS item_index, coalesce(n, 0) AS times_logged,
       CASE WHEN r.batch_id IS NULL THEN 'orphan' WHEN n IS NULL THEN 'missing' WHEN n = 1 THEN 'logged' ELSE 'repeated' END AS status,
       coalesce(labels > 1, false) AS conflict
FROM r FULL JOIN l ON r.batch_id = l.batch_id AND r.item_index = l.item_index
