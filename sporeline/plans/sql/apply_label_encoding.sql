WITH l AS (UNPIVOT (SELECT coalesce(cap_shape, 'nan') AS cap_shape, coalesce(cap_color, 'nan') AS cap_color,
                           coalesce(habitat, 'nan') AS habitat, coalesce(ring_type, 'nan') AS ring_type FROM field_specimens)
           ON COLUMNS(*) INTO NAME col VALUE value),
codes AS (SELECT col, value, (row_number() OVER (PARTITION BY col ORDER BY value COLLATE "C") - 1)::INTEGER AS code
          FROM (SELECT DISTINCT col, value FROM l))
SELECT p.id,
  coalesce((SELECT code FROM codes WHERE col = 'cap_shape' AND value = coalesce(p.cap_shape, 'nan')), 0) AS cap_shape,
  coalesce((SELECT code FROM codes WHERE col = 'cap_color' AND value = coalesce(p.cap_color, 'nan')), 0) AS cap_color,
  coalesce((SELECT code FROM codes WHERE col = 'habitat' AND value = coalesce(p.habitat, 'nan')), 0) AS habitat,
  coalesce((SELECT code FROM codes WHERE col = 'ring_type' AND value = coalesce(p.ring_type, 'nan')), 0) AS ring_type
FROM prediction_log p
