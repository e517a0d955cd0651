WITH c AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw,
                  CASE WHEN lower(class) IN ('p', 'poison', 'poisonous') THEN 1 ELSE 0 END AS class_encoded
           FROM field_specimens),
s AS (SELECT avg(cd) m1, stddev_pop(cd) s1, avg(sh) m2, stddev_pop(sh) s2, avg(sw) m3, stddev_pop(sw) s3 FROM c),
kept AS (SELECT id, cd, sh, sw FROM c, s
         WHERE abs((cd - m1) / s1) < 2.5 AND abs((sh - m2) / s2) < 2.5 AND abs((sw - m3) / s3) < 2.5)
SELECT c.id, kept.cd AS cap_diameter, kept.sh AS stem_height, kept.sw AS stem_width, c.class_encoded
FROM c LEFT JOIN kept USING (id)
