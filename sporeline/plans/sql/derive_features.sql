WITH c AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw FROM field_specimens)
SELECT id, cd / (sh + 1e-8) AS cap_to_stem_ratio, sw * sh AS stem_volume_proxy FROM c
