WITH e AS (SELECT id, habitat, CASE WHEN lower(class) IN ('p', 'poison', 'poisonous') THEN 1 ELSE 0 END AS class_encoded,
                  CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw FROM field_specimens),
k AS (SELECT habitat, count(*) AS n FROM e GROUP BY habitat),
c AS (SELECT e.*, CASE WHEN k.n >= 1000 THEN e.habitat ELSE 'Other' END AS h FROM e JOIN k ON e.habitat IS NOT DISTINCT FROM k.habitat),
s AS (SELECT avg(cd) m1, stddev_pop(cd) s1, avg(sh) m2, stddev_pop(sh) s2, avg(sw) m3, stddev_pop(sw) s3 FROM e)
SELECT h AS habitat, count(*)::BIGINT AS rows, sum(class_encoded)::BIGINT AS positives FROM c, s
WHERE abs((cd - m1) / s1) < 2.5 AND abs((sh - m2) / s2) < 2.5 AND abs((sw - m3) / s3) < 2.5
GROUP BY h
