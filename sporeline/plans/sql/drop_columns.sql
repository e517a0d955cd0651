SELECT * EXCLUDE (gill_spacing, stem_surface, stem_root, spore_print_color, veil_type, veil_color) FROM field_specimens
