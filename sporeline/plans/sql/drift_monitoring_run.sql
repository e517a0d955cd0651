WITH base AS (SELECT * FROM field_specimens),
cur AS (SELECT * FROM prediction_log
        WHERE created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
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
ks AS (SELECT d.column_name, d.statistic, d.statistic * sqrt(n.n::DOUBLE * n.m / (n.n + n.m)) AS lam
       FROM d JOIN n USING (column_name)),
ksp AS (SELECT column_name, 'ks' AS test, statistic,
               CASE WHEN lam < 0.2 THEN 1.0
                    ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(power(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam))
                                                       FROM range(1, 101) t(k)))) END AS p_value
        FROM ks),
tb AS (SELECT column_name, x FROM (SELECT cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat FROM base)
       UNPIVOT (x FOR column_name IN (cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat))),
tc AS (SELECT column_name, x FROM (SELECT cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat FROM cur)
       UNPIVOT (x FOR column_name IN (cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat))),
pa AS (SELECT column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS p FROM tb GROUP BY column_name, x),
pb AS (SELECT column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS q FROM tc GROUP BY column_name, x),
sc AS (SELECT column_name, sum(abs(p - q)) AS score FROM pa JOIN pb USING (column_name, x) GROUP BY column_name),
cols AS (SELECT * FROM (VALUES ('cap_shape'), ('cap_color'), ('cap_surface'), ('gill_color'), ('gill_attachment'),
                               ('stem_color'), ('ring_type'), ('habitat')) t(column_name)),
cat AS (SELECT cols.column_name, 'categorical' AS test, coalesce(sc.score, 1.0) AS statistic,
               CASE WHEN sc.score IS NULL THEN 0.001 WHEN sc.score > 0.2 THEN 0.1 ELSE 0.9 END AS p_value
        FROM cols LEFT JOIN sc USING (column_name)),
allr AS (SELECT * FROM ksp UNION ALL SELECT * FROM cat)
SELECT column_name, test, statistic, p_value, p_value < 0.05 AS drifted,
       (sum(CASE WHEN p_value < 0.05 THEN 1 ELSE 0 END) OVER ())::INTEGER AS n_drifted
FROM allr
