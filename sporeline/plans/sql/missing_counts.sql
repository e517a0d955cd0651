WITH f AS (SELECT * FROM field_specimens),
m AS (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing FROM f
  UNION ALL SELECT 'cap_diameter', count(*) FILTER (WHERE cap_diameter IS NULL OR isnan(cap_diameter)) FROM f
  UNION ALL SELECT 'cap_shape', count(*) FILTER (WHERE cap_shape IS NULL) FROM f
  UNION ALL SELECT 'cap_surface', count(*) FILTER (WHERE cap_surface IS NULL) FROM f
  UNION ALL SELECT 'cap_color', count(*) FILTER (WHERE cap_color IS NULL) FROM f
  UNION ALL SELECT 'does_bruise_or_bleed', count(*) FILTER (WHERE does_bruise_or_bleed IS NULL) FROM f
  UNION ALL SELECT 'gill_attachment', count(*) FILTER (WHERE gill_attachment IS NULL) FROM f
  UNION ALL SELECT 'gill_spacing', count(*) FILTER (WHERE gill_spacing IS NULL) FROM f
  UNION ALL SELECT 'gill_color', count(*) FILTER (WHERE gill_color IS NULL) FROM f
  UNION ALL SELECT 'stem_height', count(*) FILTER (WHERE stem_height IS NULL OR isnan(stem_height)) FROM f
  UNION ALL SELECT 'stem_width', count(*) FILTER (WHERE stem_width IS NULL OR isnan(stem_width)) FROM f
  UNION ALL SELECT 'stem_root', count(*) FILTER (WHERE stem_root IS NULL) FROM f
  UNION ALL SELECT 'stem_surface', count(*) FILTER (WHERE stem_surface IS NULL) FROM f
  UNION ALL SELECT 'stem_color', count(*) FILTER (WHERE stem_color IS NULL) FROM f
  UNION ALL SELECT 'veil_type', count(*) FILTER (WHERE veil_type IS NULL) FROM f
  UNION ALL SELECT 'veil_color', count(*) FILTER (WHERE veil_color IS NULL) FROM f
  UNION ALL SELECT 'has_ring', count(*) FILTER (WHERE has_ring IS NULL) FROM f
  UNION ALL SELECT 'ring_type', count(*) FILTER (WHERE ring_type IS NULL) FROM f
  UNION ALL SELECT 'spore_print_color', count(*) FILTER (WHERE spore_print_color IS NULL) FROM f
  UNION ALL SELECT 'habitat', count(*) FILTER (WHERE habitat IS NULL) FROM f
  UNION ALL SELECT 'season', count(*) FILTER (WHERE season IS NULL) FROM f
  UNION ALL SELECT 'class', count(*) FILTER (WHERE class IS NULL) FROM f
  UNION ALL SELECT 'data_version', count(*) FILTER (WHERE data_version IS NULL) FROM f
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM f),
n AS (SELECT count(*) AS rows FROM field_specimens),
a AS (SELECT column_name, missing, missing::DOUBLE / rows AS share, 0 AS last FROM m, n
      UNION ALL SELECT '__total__', sum(missing), sum(missing)::DOUBLE / (max(rows) * 24), 1 FROM m, n)
SELECT column_name, missing::BIGINT AS missing, share,
       row_number() OVER (ORDER BY last, missing DESC, column_name COLLATE "C")::INTEGER AS rank
FROM a
