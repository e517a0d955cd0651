WITH f AS (SELECT id, CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw,
                  coalesce(class, 'nan') AS cls, coalesce(does_bruise_or_bleed, 'nan') AS bruise,
                  coalesce(has_ring, 'nan') AS ring, habitat, season FROM field_specimens),
cc AS (SELECT cls, (row_number() OVER (ORDER BY cls COLLATE "C") - 1)::INTEGER AS code FROM (SELECT DISTINCT cls FROM f)),
bc AS (SELECT bruise, (row_number() OVER (ORDER BY bruise COLLATE "C") - 1)::INTEGER AS code FROM (SELECT DISTINCT bruise FROM f)),
rc AS (SELECT ring, (row_number() OVER (ORDER BY ring COLLATE "C") - 1)::INTEGER AS code FROM (SELECT DISTINCT ring FROM f)),
hk AS (SELECT habitat, count(*) AS n FROM f GROUP BY habitat),
s AS (SELECT avg(cd) m1, stddev_pop(cd) s1, avg(sh) m2, stddev_pop(sh) s2, avg(sw) m3, stddev_pop(sw) s3 FROM f)
SELECT f.id, cd AS cap_diameter, sh AS stem_height, sw AS stem_width, cc.code AS class_encoded,
       bc.code AS does_bruise_or_bleed_encoded, rc.code AS has_ring_encoded,
       CASE WHEN hk.n >= 1000 THEN f.habitat ELSE 'Other' END AS habitat, season
FROM f JOIN cc USING (cls) JOIN bc USING (bruise) JOIN rc USING (ring)
     JOIN hk ON f.habitat IS NOT DISTINCT FROM hk.habitat, s
WHERE coalesce(CASE WHEN s1 > 0 THEN abs((cd - m1) / s1) < 2.5 END, true)
  AND coalesce(CASE WHEN s2 > 0 THEN abs((sh - m2) / s2) < 2.5 END, true)
  AND coalesce(CASE WHEN s3 > 0 THEN abs((sw - m3) / s3) < 2.5 END, true)
