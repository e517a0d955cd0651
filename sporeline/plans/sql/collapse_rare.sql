WITH l AS (SELECT col, v FROM (SELECT habitat, stem_color, gill_color, cap_color, cap_shape, cap_surface, ring_type FROM field_specimens)
           UNPIVOT INCLUDE NULLS (v FOR col IN (habitat, stem_color, gill_color, cap_color, cap_shape, cap_surface, ring_type))),
c AS (SELECT col, v, count(*) AS n FROM l GROUP BY ALL),
keep AS (SELECT col, v FROM c WHERE n >= 1000)
SELECT id,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'habitat' AND v IS NOT DISTINCT FROM f.habitat) THEN habitat ELSE 'Other' END AS habitat,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'stem_color' AND v IS NOT DISTINCT FROM f.stem_color) THEN stem_color ELSE 'Other' END AS stem_color,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'gill_color' AND v IS NOT DISTINCT FROM f.gill_color) THEN gill_color ELSE 'Other' END AS gill_color,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'cap_color' AND v IS NOT DISTINCT FROM f.cap_color) THEN cap_color ELSE 'Other' END AS cap_color,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'cap_shape' AND v IS NOT DISTINCT FROM f.cap_shape) THEN cap_shape ELSE 'Other' END AS cap_shape,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'cap_surface' AND v IS NOT DISTINCT FROM f.cap_surface) THEN cap_surface ELSE 'Other' END AS cap_surface,
  CASE WHEN EXISTS (SELECT 1 FROM keep WHERE col = 'ring_type' AND v IS NOT DISTINCT FROM f.ring_type) THEN ring_type ELSE 'Other' END AS ring_type
FROM field_specimens f
