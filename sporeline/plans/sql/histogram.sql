WITH v AS (
  SELECT 'cap_diameter' AS column_name, cap_diameter AS x FROM field_specimens
  UNION ALL SELECT 'stem_height', stem_height FROM field_specimens
  UNION ALL SELECT 'stem_width', stem_width FROM field_specimens),
x AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM x GROUP BY column_name),
b AS (SELECT x.column_name,
             CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 30)) + 1, 30) END AS bin
      FROM x JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, unnest(range(1, 31)) AS bin FROM r)
SELECT g.column_name, g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower,
       lo + g.bin * ((hi - lo) / 30) AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c USING (column_name, bin)
