WITH h AS (SELECT id, ('0x' || substr(md5('42:split:' || id::VARCHAR), 1, 13))::BIGINT AS h FROM field_specimens),
n AS (SELECT ceil(count(*) * 3 / 10.0)::BIGINT AS t FROM field_specimens),
v AS (SELECT t, ceil(t / 3.0)::BIGINT AS v FROM n),
r AS (SELECT id, row_number() OVER (ORDER BY h, id) AS rk FROM h),
s AS (SELECT id, CASE WHEN rk <= v THEN 'validation' WHEN rk <= t THEN 'test' ELSE 'train' END AS split FROM r, v)
SELECT 'exp_new_0001' AS experiment_id, split, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids
FROM s GROUP BY split
