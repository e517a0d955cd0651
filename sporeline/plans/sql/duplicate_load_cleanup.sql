WITH g AS (SELECT id, min(id) OVER (PARTITION BY class, cap_diameter, cap_shape, cap_surface, cap_color, does_bruise_or_bleed, gill_attachment, gill_spacing, gill_color, stem_height, stem_width, stem_root, stem_surface, stem_color, veil_type, veil_color, has_ring, ring_type, spore_print_color, habitat, season, created_at, data_version) AS kept_id FROM field_specimens)
SELECT id, kept_id, (SELECT count(*) FROM split_members WHERE feature_id = g.id) AS memberships FROM g WHERE id <> kept_id
