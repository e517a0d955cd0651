WITH base AS (SELECT * FROM field_specimens WHERE created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
cur AS (SELECT * FROM field_specimens WHERE created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
v AS (
  SELECT 'cap_diameter' AS column_name, 'a' AS side, cap_diameter AS x FROM base
  UNION ALL SELECT 'stem_height', 'a', stem_height FROM base
  UNION ALL SELECT 'stem_width', 'a', stem_width FROM base
  UNION ALL SELECT 'cap_diameter', 'b', cap_diameter FROM cur
  UNION ALL SELECT 'stem_height', 'b', stem_height FROM cur
  UNION ALL SELECT 'stem_width', 'b', stem_width FROM cur),
c AS (SELECT column_name, x, count(*) FILTER (WHERE side = 'a') AS a, count(*) FILTER (WHERE side = 'b') AS b
      FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
n AS (SELECT column_name, sum(a) AS n, sum(b) AS m FROM c GROUP BY column_name),
cum AS (SELECT c.column_name, sum(a) OVER w AS ca, sum(b) OVER w AS cb
        FROM c WINDOW w AS (PARTITION BY column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT cum.column_name, max(abs(ca / n.n - cb / n.m)) AS statistic
      FROM cum JOIN n USING (column_name) WHERE n.n > 0 AND n.m > 0 GROUP BY cum.column_name),
cols AS (SELECT * FROM (VALUES ('cap_diameter'), ('stem_height'), ('stem_width')) t(column_name)),
r AS (SELECT cols.column_name, coalesce(n.n, 0) AS n, coalesce(n.m, 0) AS m, d.statistic,
             d.statistic * sqrt(n.n::DOUBLE * n.m / (n.n + n.m)) AS lam
      FROM cols LEFT JOIN n USING (column_name) LEFT JOIN d USING (column_name)),
p AS (SELECT column_name, n, m, statistic,
             CASE WHEN statistic IS NULL THEN NULL WHEN lam < 0.2 THEN 1.0
                  ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(power(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam))
                                                     FROM range(1, 101) t(k)))) END AS p_value
      FROM r)
SELECT column_name, n::BIGINT AS n_baseline, m::BIGINT AS n_current, statistic, p_value,
       coalesce(p_value < 0.05, false) AS drifted
FROM p
