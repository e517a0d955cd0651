WITH c AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cap_diameter,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS stem_height,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS stem_width FROM field_specimens),
m AS (SELECT avg(cap_diameter) AS m1, stddev_pop(cap_diameter) AS s1, avg(stem_height) AS m2, stddev_pop(stem_height) AS s2,
             avg(stem_width) AS m3, stddev_pop(stem_width) AS s3 FROM c)
SELECT id, CASE WHEN s1 = 0 THEN 0.0 * cap_diameter ELSE (cap_diameter - m1) / s1 END AS cap_diameter,
       CASE WHEN s2 = 0 THEN 0.0 * stem_height ELSE (stem_height - m2) / s2 END AS stem_height,
       CASE WHEN s3 = 0 THEN 0.0 * stem_width ELSE (stem_width - m3) / s3 END AS stem_width
FROM c, m
