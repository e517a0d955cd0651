WITH f AS (SELECT id, list_filter([
  CASE WHEN NOT regexp_full_match(cap_color, '[a-z]') THEN 'cap_color' END,
  CASE WHEN NOT isfinite(cap_diameter) OR cap_diameter < 0 THEN 'cap_diameter' END,
  CASE WHEN NOT regexp_full_match(cap_shape, '[a-z]') THEN 'cap_shape' END,
  CASE WHEN NOT regexp_full_match(cap_surface, '[a-z]') THEN 'cap_surface' END,
  CASE WHEN class IS NULL OR class NOT IN ('p', 'e') THEN 'class' END,
  CASE WHEN does_bruise_or_bleed NOT IN ('t', 'f') THEN 'does_bruise_or_bleed' END,
  CASE WHEN NOT regexp_full_match(gill_attachment, '[a-z]') THEN 'gill_attachment' END,
  CASE WHEN NOT regexp_full_match(gill_color, '[a-z]') THEN 'gill_color' END,
  CASE WHEN NOT regexp_full_match(gill_spacing, '[a-z]') THEN 'gill_spacing' END,
  CASE WHEN NOT regexp_full_match(habitat, '[a-z]') THEN 'habitat' END,
  CASE WHEN has_ring NOT IN ('t', 'f') THEN 'has_ring' END,
  CASE WHEN NOT regexp_full_match(ring_type, '[a-z]') THEN 'ring_type' END,
  CASE WHEN NOT regexp_full_match(season, '[a-z]') THEN 'season' END,
  CASE WHEN NOT regexp_full_match(spore_print_color, '[a-z]') THEN 'spore_print_color' END,
  CASE WHEN NOT regexp_full_match(stem_color, '[a-z]') THEN 'stem_color' END,
  CASE WHEN NOT isfinite(stem_height) OR stem_height < 0 THEN 'stem_height' END,
  CASE WHEN NOT regexp_full_match(stem_root, '[a-z]') THEN 'stem_root' END,
  CASE WHEN NOT regexp_full_match(stem_surface, '[a-z]') THEN 'stem_surface' END,
  CASE WHEN NOT isfinite(stem_width) OR stem_width < 0 THEN 'stem_width' END,
  CASE WHEN NOT regexp_full_match(veil_color, '[a-z]') THEN 'veil_color' END,
  CASE WHEN NOT regexp_full_match(veil_type, '[a-z]') THEN 'veil_type' END], lambda c: c IS NOT NULL) AS failed FROM field_specimens)
SELECT id, len(failed) = 0 AS accepted, len(failed)::INTEGER AS n_failed, array_to_string(failed, ',') AS failed_columns FROM f
