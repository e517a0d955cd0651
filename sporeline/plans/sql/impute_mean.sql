WITH c AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cap_diameter,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS stem_height,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS stem_width FROM field_specimens),
m AS (SELECT avg(cap_diameter) AS a, avg(stem_height) AS b, avg(stem_width) AS c FROM c)
SELECT id, coalesce(cap_diameter, a) AS cap_diameter, coalesce(stem_height, b) AS stem_height, coalesce(stem_width, m.c) AS stem_width
FROM c, m
