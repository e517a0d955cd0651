WITH m AS (SELECT DISTINCT experiment_id, split, s.* FROM split_members JOIN field_specimens s ON s.id = feature_id),
t AS (SELECT * FROM m WHERE split = 'train'),
l AS (SELECT DISTINCT a.experiment_id, a.split, a.id FROM m a JOIN t b ON a.experiment_id = b.experiment_id AND a.id <> b.id
      AND a.class IS NOT DISTINCT FROM b.class AND a.cap_diameter IS NOT DISTINCT FROM b.cap_diameter AND a.cap_shape IS NOT DISTINCT FROM b.cap_shape AND a.cap_surface IS NOT DISTINCT FROM b.cap_surface AND a.cap_color IS NOT DISTINCT FROM b.cap_color AND a.does_bruise_or_bleed IS NOT DISTINCT FROM b.does_bruise_or_bleed AND a.gill_attachment IS NOT DISTINCT FROM b.gill_attachment AND a.gill_spacing IS NOT DISTINCT FROM b.gill_spacing AND a.gill_color IS NOT DISTINCT FROM b.gill_color AND a.stem_height IS NOT DISTINCT FROM b.stem_height AND a.stem_width IS NOT DISTINCT FROM b.stem_width AND a.stem_root IS NOT DISTINCT FROM b.stem_root AND a.stem_surface IS NOT DISTINCT FROM b.stem_surface AND a.stem_color IS NOT DISTINCT FROM b.stem_color AND a.veil_type IS NOT DISTINCT FROM b.veil_type AND a.veil_color IS NOT DISTINCT FROM b.veil_color AND a.has_ring IS NOT DISTINCT FROM b.has_ring AND a.ring_type IS NOT DISTINCT FROM b.ring_type AND a.spore_print_color IS NOT DISTINCT FROM b.spore_print_color AND a.habitat IS NOT DISTINCT FROM b.habitat AND a.season IS NOT DISTINCT FROM b.season
      WHERE a.split <> 'train'),
k AS (SELECT DISTINCT experiment_id, split FROM split_members WHERE split IN ('test', 'validation')),
r AS (SELECT experiment_id, split, (SELECT count(*) FROM m WHERE m.experiment_id = k.experiment_id AND m.split = k.split) AS specimens,
             (SELECT count(*) FROM l WHERE l.experiment_id = k.experiment_id AND l.split = k.split) AS leaked FROM k)
SELECT *, leaked / nullif(specimens, 0) AS leaked_share FROM r
