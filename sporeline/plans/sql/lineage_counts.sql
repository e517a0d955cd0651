WITH c AS (SELECT CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS cd,
                  CASE WHEN isnan(stem_height) THEN NULL ELSE stem_height END AS sh,
                  CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS sw FROM field_specimens),
s AS (SELECT avg(cd) m1, stddev_pop(cd) s1, avg(sh) m2, stddev_pop(sh) s2, avg(sw) m3, stddev_pop(sw) s3 FROM c),
n AS (SELECT count(*) AS n_in,
             count(*) FILTER (WHERE abs((cd - m1) / s1) < 2.5 AND abs((sh - m2) / s2) < 2.5 AND abs((sw - m3) / s3) < 2.5) AS n_out
      FROM c, s)
SELECT step_order, processing_step,
       (CASE WHEN step_order > 5 THEN n_out ELSE n_in END)::BIGINT AS input_records,
       (CASE WHEN step_order >= 5 THEN n_out ELSE n_in END)::BIGINT AS output_records
FROM n, (VALUES (1, 'drop_columns'), (2, 'encode_target_flags'), (3, 'impute_sample'), (4, 'collapse_rare'),
                (5, 'zscore_filter'), (6, 'one_hot')) v(step_order, processing_step)
