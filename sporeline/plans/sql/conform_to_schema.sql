SELECT id,
  CASE WHEN cap_diameter IS NULL OR isnan(cap_diameter) OR isinf(cap_diameter) OR abs(round(cap_diameter, 6)) >= 10000 THEN NULL
       ELSE round(cap_diameter, 6)::DECIMAL(10, 6) END AS cap_diameter,
  CASE WHEN stem_height IS NULL OR isnan(stem_height) OR isinf(stem_height) OR abs(round(stem_height, 6)) >= 10000 THEN NULL
       ELSE round(stem_height, 6)::DECIMAL(10, 6) END AS stem_height,
  CASE WHEN stem_width IS NULL OR isnan(stem_width) OR isinf(stem_width) OR abs(round(stem_width, 6)) >= 10000 THEN NULL
       ELSE round(stem_width, 6)::DECIMAL(10, 6) END AS stem_width,
  CASE WHEN length(cap_shape) > 50 THEN NULL ELSE cap_shape END AS cap_shape,
  CASE WHEN length(class) > 10 THEN NULL ELSE class END AS class,
  coalesce(data_version, 'run_0001') AS data_version, created_at
FROM field_specimens
