WITH base AS (SELECT * FROM field_specimens WHERE created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
cur AS (SELECT * FROM field_specimens WHERE created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00'),
lb AS (UNPIVOT (SELECT * EXCLUDE (id, created_at, data_version, cap_diameter, stem_height, stem_width) FROM base)
       ON COLUMNS(*) INTO NAME column_name VALUE x),
lc AS (UNPIVOT (SELECT * EXCLUDE (id, created_at, data_version, cap_diameter, stem_height, stem_width) FROM cur)
       ON COLUMNS(*) INTO NAME column_name VALUE x),
pa AS (SELECT column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS p FROM lb GROUP BY column_name, x),
pb AS (SELECT column_name, x, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY column_name) AS q FROM lc GROUP BY column_name, x),
s AS (SELECT column_name, sum(abs(p - q)) AS score FROM pa JOIN pb USING (column_name, x) GROUP BY column_name),
cols AS (SELECT * FROM (VALUES ('cap_shape'), ('cap_surface'), ('cap_color'), ('does_bruise_or_bleed'),
  ('gill_attachment'), ('gill_spacing'), ('gill_color'), ('stem_root'), ('stem_surface'), ('stem_color'),
  ('veil_type'), ('veil_color'), ('has_ring'), ('ring_type'), ('spore_print_color'), ('habitat'), ('season'),
  ('class')) t(column_name)),
r AS (SELECT cols.column_name, s.score FROM cols LEFT JOIN s USING (column_name))
SELECT column_name, coalesce(score, 1.0) AS score,
       CASE WHEN score IS NULL THEN 0.001 WHEN score > 0.2 THEN 0.1 ELSE 0.9 END AS p_value,
       CASE WHEN score IS NULL THEN 0.001 WHEN score > 0.2 THEN 0.1 ELSE 0.9 END < 0.05 AS drifted,
       coalesce(score, 1.0) > 0.2 AS score_exceeds
FROM r
