WITH f AS (SELECT * EXCLUDE (id) FROM field_specimens),
num AS (
  SELECT c AS column_name, 'double' AS dtype, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
  FROM (SELECT 'cap_diameter' AS c, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS x FROM f
        UNION ALL SELECT 'stem_height', CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END FROM f
        UNION ALL SELECT 'stem_width', CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END FROM f) GROUP BY c),
l AS (UNPIVOT (SELECT * EXCLUDE (cap_diameter, stem_height, stem_width, created_at) FROM f) ON COLUMNS(*) INTO NAME c VALUE v),
vc AS (SELECT c, v, count(*) AS n FROM l GROUP BY ALL),
txt AS (SELECT c AS column_name, 'string' AS dtype, sum(n) AS count, count(*) AS distinct_n,
               arg_min(v, (-n, v COLLATE "C")) AS top, max(n) AS top_freq FROM vc GROUP BY c)
SELECT column_name, dtype, count::BIGINT AS count, mean, std, min, q25, q50, q75, max,
       NULL::BIGINT AS "distinct", NULL::VARCHAR AS top, NULL::BIGINT AS top_freq FROM num
UNION ALL
SELECT column_name, dtype, count::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, distinct_n::BIGINT, top, top_freq::BIGINT FROM txt
UNION ALL
SELECT 'created_at', 'timestamp', count(created_at)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM f
