WITH base AS (SELECT * FROM field_specimens),
cur AS (SELECT *, strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month FROM prediction_log),
months AS (SELECT DISTINCT month FROM cur),
vb AS (SELECT 'cap_diameter' AS column_name, cap_diameter AS x FROM base
       UNION ALL SELECT 'stem_height', stem_height FROM base UNION ALL SELECT 'stem_width', stem_width FROM base),
vc AS (SELECT month, 'cap_diameter' AS column_name, cap_diameter AS x FROM cur
       UNION ALL SELECT month, 'stem_height', stem_height FROM cur UNION ALL SELECT month, 'stem_width', stem_width FROM cur),
cb AS (SELECT column_name, x, count(*) AS a FROM vb WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
cc AS (SELECT month, column_name, x, count(*) AS b FROM vc WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL),
c AS (SELECT coalesce(l.month, r.month) AS month, coalesce(l.column_name, r.column_name) AS column_name,
             coalesce(l.x, r.x) AS x, coalesce(l.a, 0) AS a, coalesce(r.b, 0) AS b
      FROM (SELECT * FROM cb, months) l FULL JOIN cc r USING (month, column_name, x)),
n AS (SELECT month, column_name, sum(a) AS n, sum(b) AS m FROM c GROUP BY ALL),
cum AS (SELECT month, column_name, sum(a) OVER w AS ca, sum(b) OVER w AS cb
        FROM c WINDOW w AS (PARTITION BY month, column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT month, column_name, max(abs(ca / n.n - cb / n.m)) AS statistic
      FROM cum JOIN n USING (month, column_name) WHERE n.n > 0 AND n.m > 0 GROUP BY ALL),
ks AS (SELECT d.month, d.column_name, d.statistic, d.statistic * sqrt(n.n::DOUBLE * n.m / (n.n + n.m)) AS lam
       FROM d JOIN n USING (month, column_name)),
ksp AS (SELECT month, column_name, 'ks' AS test, statistic,
               CASE WHEN lam < 0.2 THEN 1.0
                    ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(power(-1.0, k - 1) * exp(-2.0 * k * k * lam * lam))
                                                       FROM range(1, 101) t(k)))) END AS p_value
        FROM ks),
tb AS (SELECT column_name, x FROM (SELECT cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat FROM base)
       UNPIVOT (x FOR column_name IN (cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat))),
tc AS (SELECT month, column_name, x FROM (SELECT month, cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat FROM cur)
       UNPIVOT (x FOR column_name IN (cap_shape, cap_color, cap_surface, gill_color, gill_attachment, stem_color, ring_type, habitat))),
pa AS (SELECT column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS p FROM tb GROUP BY column_name, x),
pb AS (SELECT month, column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY month, column_name) AS q
       FROM tc GROUP BY month, column_name, x),
sc AS (SELECT month, column_name, sum(abs(p - q)) AS score FROM pa JOIN pb USING (column_name, x) GROUP BY ALL),
cols AS (SELECT * FROM months, (VALUES ('cap_shape'), ('cap_color'), ('cap_surface'), ('gill_color'), ('gill_attachment'),
                                       ('stem_color'), ('ring_type'), ('habitat')) t(column_name)),
cat AS (SELECT cols.month, cols.column_name, 'categorical' AS test, coalesce(sc.score, 1.0) AS statistic,
               CASE WHEN sc.score IS NULL THEN 0.001 WHEN sc.score > 0.2 THEN 0.1 ELSE 0.9 END AS p_value
        FROM cols LEFT JOIN sc USING (month, column_name)),
allr AS (SELECT * FROM ksp UNION ALL SELECT * FROM cat)
SELECT month, column_name, test, statistic, p_value, p_value < 0.05 AS drifted FROM allr
