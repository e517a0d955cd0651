WITH h AS (SELECT id, ('0x' || substr(md5('42:split:' || id::VARCHAR), 1, 13))::BIGINT AS h FROM field_specimens),
n AS (SELECT ceil(count(*) * 3 / 10.0)::BIGINT AS n_test FROM field_specimens),
r AS (SELECT id, row_number() OVER (ORDER BY h, id) AS rk FROM h)
SELECT id, CASE WHEN rk <= n_test THEN 'test' ELSE 'train' END AS split FROM r, n
