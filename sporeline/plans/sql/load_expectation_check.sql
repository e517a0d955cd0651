WITH s AS (SELECT * REPLACE (created_at::DATE AS created_at) FROM field_specimens),
t AS (UNPIVOT (SELECT created_at AS day, class, cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season FROM s) ON class, cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season INTO NAME column_name VALUE text),
n AS (SELECT * FROM (UNPIVOT (SELECT created_at AS day, cap_diameter, stem_height, stem_width FROM s)
                     ON cap_diameter, stem_height, stem_width INTO NAME column_name VALUE number) WHERE NOT isnan(number)),
days AS (SELECT created_at AS day, count(*) AS rows FROM s GROUP BY ALL),
names AS (SELECT unnest(['class', 'cap_diameter', 'cap_shape', 'cap_surface', 'cap_color', 'does_bruise_or_bleed', 'gill_attachment', 'gill_spacing', 'gill_color', 'stem_height', 'stem_width', 'stem_root', 'stem_surface', 'stem_color', 'veil_type', 'veil_color', 'has_ring', 'ring_type', 'spore_print_color', 'habitat', 'season']) AS column_name),
seen AS (SELECT column_name, min(day) AS since FROM (SELECT column_name, day FROM t UNION ALL SELECT column_name, day FROM n) GROUP BY ALL),
first AS (SELECT column_name, text, min(day) AS day FROM t GROUP BY ALL),
ranges AS (SELECT day, column_name, min(number) AS least, max(number) AS most FROM n GROUP BY ALL),
bad AS (
  SELECT t.day, column_name, text AS value FROM t JOIN first USING (column_name, text, day)
  UNION ALL
  SELECT n.day, n.column_name, number::VARCHAR FROM n
  WHERE number < (SELECT min(least) FROM ranges r WHERE r.column_name = n.column_name AND r.day < n.day)
     OR number > (SELECT max(most) FROM ranges r WHERE r.column_name = n.column_name AND r.day < n.day)),
c AS (SELECT day, column_name, count(*) AS unexpected, count(DISTINCT value) AS new_values FROM bad GROUP BY ALL)
SELECT day, column_name, rows, CASE WHEN day > since THEN coalesce(unexpected, 0) END AS unexpected,
       CASE WHEN day > since THEN coalesce(new_values, 0) END AS new_values
FROM days CROSS JOIN names LEFT JOIN seen USING (column_name) LEFT JOIN c USING (day, column_name)
