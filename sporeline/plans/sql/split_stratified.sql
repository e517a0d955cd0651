WITH e AS (SELECT id, CASE WHEN lower(class) IN ('p', 'poison', 'poisonous') THEN 1 ELSE 0 END AS class_encoded,
                  ('0x' || substr(md5('42:split:' || id::VARCHAR), 1, 13))::BIGINT AS h FROM field_specimens),
tot AS (SELECT count(*) AS n, ceil(count(*) * 2 / 10.0)::BIGINT AS n_test FROM e),
k AS (SELECT class_encoded, count(*) AS nk FROM e GROUP BY class_encoded),
q AS (SELECT class_encoded, nk, (n_test * nk) // n AS base, (n_test * nk) % n AS rem, n_test FROM k, tot),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, class_encoded) AS ord,
             n_test - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT class_encoded, base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS quota FROM o),
r AS (SELECT id, class_encoded, row_number() OVER (PARTITION BY class_encoded ORDER BY h, id) AS rk FROM e)
SELECT id, r.class_encoded, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split FROM r JOIN quota USING (class_encoded)
