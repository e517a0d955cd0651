WITH c AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cap_diameter,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS stem_height,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS stem_width FROM field_specimens),
s AS (SELECT avg(cap_diameter) AS m1, stddev_pop(cap_diameter) AS s1, avg(stem_height) AS m2,
             stddev_pop(stem_height) AS s2, avg(stem_width) AS m3, stddev_pop(stem_width) AS s3 FROM c)
SELECT id, cap_diameter, stem_height, stem_width FROM c, s
WHERE coalesce(CASE WHEN s1 > 0 THEN abs((cap_diameter - m1) / s1) < 2.5 END, true)
  AND coalesce(CASE WHEN s2 > 0 THEN abs((stem_height - m2) / s2) < 2.5 END, true)
  AND coalesce(CASE WHEN s3 > 0 THEN abs((stem_width - m3) / s3) < 2.5 END, true)
