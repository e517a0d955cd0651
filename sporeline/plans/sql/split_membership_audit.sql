WITH s AS (SELECT experiment_id, count(*) FILTER (WHERE split = 'train') AS train_rows,
                  count(*) FILTER (WHERE split = 'test') AS test_rows, count(*) FILTER (WHERE split = 'validation') AS validation_rows,
                  count(DISTINCT feature_id) AS distinct_ids, count(*) FILTER (WHERE feature_id IS NULL) AS null_ids
           FROM split_members GROUP BY experiment_id),
p AS (SELECT experiment_id, feature_id, split, count(*) AS n FROM split_members WHERE feature_id IS NOT NULL GROUP BY ALL),
r AS (SELECT experiment_id, sum(n - 1) AS repeated_rows FROM p GROUP BY experiment_id),
i AS (SELECT experiment_id, feature_id, count(*) AS splits FROM p GROUP BY ALL),
mu AS (SELECT experiment_id, count(*) FILTER (WHERE splits > 1) AS multi_split_ids FROM i GROUP BY experiment_id),
d AS (SELECT experiment_id, count(*) AS dangling_ids FROM i WHERE feature_id NOT IN (SELECT id FROM field_specimens) GROUP BY experiment_id)
SELECT s.experiment_id, train_rows::BIGINT AS train_rows, test_rows::BIGINT AS test_rows, validation_rows::BIGINT AS validation_rows,
       distinct_ids::BIGINT AS distinct_ids, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows,
       coalesce(dangling_ids, 0)::BIGINT AS dangling_ids, null_ids::BIGINT AS null_ids,
       coalesce(multi_split_ids, 0)::BIGINT AS multi_split_ids
FROM s LEFT JOIN r USING (experiment_id) LEFT JOIN d USING (experiment_id) LEFT JOIN mu USING (experiment_id)
