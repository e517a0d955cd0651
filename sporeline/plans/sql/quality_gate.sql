WITH n AS (SELECT count(*) AS rows FROM field_specimens),
t AS (SELECT count(*) FILTER (WHERE v IS NULL) AS nulls FROM (SELECT cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season, class, data_version FROM field_specimens)
        UNPIVOT INCLUDE NULLS (v FOR c IN (cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season, class, data_version))),
d AS (SELECT count(*) FILTER (WHERE cap_diameter IS NULL OR isnan(cap_diameter))
           + count(*) FILTER (WHERE stem_height IS NULL OR isnan(stem_height))
           + count(*) FILTER (WHERE stem_width IS NULL OR isnan(stem_width))
           + count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE created_at IS NULL) AS nd FROM field_specimens)
SELECT rows::BIGINT AS rows, 24 AS columns, (nulls + nd)::BIGINT AS missing_cells, rows >= 101 AS enough_rows,
       true AS enough_cols, rows > 0 AS not_empty, true AS has_class, rows <= 100000 AS under_cap,
       rows >= 101 AND rows > 0 AND rows <= 100000 AS passed
FROM n, t, d
