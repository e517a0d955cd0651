WITH k AS (SELECT id, class, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw
           FROM field_specimens WHERE class IS NOT NULL),
codes AS (SELECT class, (row_number() OVER (ORDER BY class COLLATE "C") - 1)::INTEGER AS label
          FROM (SELECT DISTINCT class FROM k)),
m AS (SELECT avg(cd) AS a, avg(sh) AS b, avg(sw) AS c FROM k)
SELECT k.id, codes.label, coalesce(cd, m.a) AS cap_diameter, coalesce(sh, m.b) AS stem_height, coalesce(sw, m.c) AS stem_width
FROM k JOIN codes USING (class), m
