WITH f AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM field_specimens),
l AS (SELECT day, 'cap_diameter' AS column_name, (cap_diameter IS NULL OR isnan(cap_diameter))::INT AS m FROM f
      UNION ALL SELECT day, 'stem_height', (stem_height IS NULL OR isnan(stem_height))::INT FROM f
      UNION ALL SELECT day, 'stem_width', (stem_width IS NULL OR isnan(stem_width))::INT FROM f
      UNION ALL SELECT day, c, (v IS NULL)::INT FROM (SELECT day, cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season, class, data_version FROM f)
        UNPIVOT INCLUDE NULLS (v FOR c IN (cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season, class, data_version)))
SELECT day, column_name, count(*)::BIGINT AS rows, avg(m) AS missing_rate FROM l GROUP BY ALL
