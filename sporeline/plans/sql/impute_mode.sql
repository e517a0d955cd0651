WITH l AS (UNPIVOT (SELECT cap_shape, cap_surface, gill_spacing, stem_root, veil_type, does_bruise_or_bleed, habitat FROM field_specimens)
           ON COLUMNS(*) INTO NAME col VALUE v),
c AS (SELECT col, v, count(*) AS n FROM l GROUP BY ALL),
m AS (SELECT col, arg_min(v, (-n, v)) AS mode FROM c GROUP BY col)
SELECT id,
  coalesce(cap_shape, (SELECT mode FROM m WHERE col = 'cap_shape')) AS cap_shape,
  coalesce(cap_surface, (SELECT mode FROM m WHERE col = 'cap_surface')) AS cap_surface,
  coalesce(gill_spacing, (SELECT mode FROM m WHERE col = 'gill_spacing')) AS gill_spacing,
  coalesce(stem_root, (SELECT mode FROM m WHERE col = 'stem_root')) AS stem_root,
  coalesce(veil_type, (SELECT mode FROM m WHERE col = 'veil_type')) AS veil_type,
  coalesce(does_bruise_or_bleed, (SELECT mode FROM m WHERE col = 'does_bruise_or_bleed')) AS does_bruise_or_bleed,
  coalesce(habitat, (SELECT mode FROM m WHERE col = 'habitat')) AS habitat
FROM field_specimens
