WITH l AS (SELECT col, v FROM (SELECT class, cap_shape, habitat, veil_type FROM field_specimens)
           UNPIVOT (v FOR col IN (class, cap_shape, habitat, veil_type))),
mode AS (SELECT col, arg_min(v, (-n, v COLLATE "C")) AS m FROM (SELECT col, v, count(*) AS n FROM l GROUP BY ALL) GROUP BY col),
med AS (SELECT quantile_cont(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, 0.5) AS a,
               quantile_cont(CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END, 0.5) AS b,
               quantile_cont(CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END, 0.5) AS c FROM field_specimens),
f AS (SELECT id,
             coalesce(class, (SELECT m FROM mode WHERE col = 'class')) AS class,
             coalesce(cap_shape, (SELECT m FROM mode WHERE col = 'cap_shape')) AS cap_shape,
             coalesce(habitat, (SELECT m FROM mode WHERE col = 'habitat')) AS habitat,
             coalesce(veil_type, (SELECT m FROM mode WHERE col = 'veil_type')) AS veil_type,
             coalesce(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, med.a) AS cd,
             coalesce(CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END, med.b) AS sh,
             coalesce(CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END, med.c) AS sw
      FROM field_specimens, med),
codes AS (SELECT id,
  dense_rank() OVER (ORDER BY class COLLATE "C") - 1 AS class,
  dense_rank() OVER (ORDER BY cap_shape COLLATE "C") - 1 AS cap_shape,
  dense_rank() OVER (ORDER BY habitat COLLATE "C") - 1 AS habitat,
  dense_rank() OVER (ORDER BY veil_type COLLATE "C") - 1 AS veil_type, cd, sh, sw FROM f),
st AS (SELECT avg(cap_shape) m1, stddev_pop(cap_shape) s1, avg(habitat) m2, stddev_pop(habitat) s2,
              avg(veil_type) m3, stddev_pop(veil_type) s3, avg(cd) m4, stddev_pop(cd) s4,
              avg(sh) m5, stddev_pop(sh) s5, avg(sw) m6, stddev_pop(sw) s6 FROM codes),
sc AS (SELECT id, class::INTEGER AS class,
              CASE WHEN s1 = 0 THEN 0.0 ELSE (cap_shape - m1) / s1 END AS cap_shape,
              CASE WHEN s2 = 0 THEN 0.0 ELSE (habitat - m2) / s2 END AS habitat,
              CASE WHEN s3 = 0 THEN 0.0 ELSE (veil_type - m3) / s3 END AS veil_type,
              CASE WHEN s4 = 0 THEN 0.0 ELSE (cd - m4) / s4 END AS cap_diameter,
              CASE WHEN s5 = 0 THEN 0.0 ELSE (sh - m5) / s5 END AS stem_height,
              CASE WHEN s6 = 0 THEN 0.0 ELSE (sw - m6) / s6 END AS stem_width
       FROM codes, st)
SELECT *, cap_diameter / (stem_height + 1e-8) AS cap_to_stem_ratio, stem_width * stem_height AS stem_volume_proxy FROM sc
