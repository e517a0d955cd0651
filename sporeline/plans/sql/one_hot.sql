WITH l AS (UNPIVOT (SELECT id, cap_shape, habitat, season FROM field_specimens) ON cap_shape, habitat, season
           INTO NAME column_name VALUE v),
firsts AS (SELECT column_name, min(v COLLATE "C") AS first_v FROM l GROUP BY column_name),
ids AS (SELECT f.id, c.column_name FROM field_specimens f, (VALUES ('cap_shape'), ('habitat'), ('season')) c(column_name))
SELECT ids.id, ids.column_name,
       CASE WHEN l.v IS NULL OR l.v = firsts.first_v THEN NULL ELSE ids.column_name || '_' || l.v END AS hot
FROM ids LEFT JOIN l USING (id, column_name) LEFT JOIN firsts USING (column_name)
