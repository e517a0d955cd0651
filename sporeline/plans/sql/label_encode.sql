WITH l AS (UNPIVOT (SELECT id, coalesce(class, 'nan') AS class, coalesce(cap_shape, 'nan') AS cap_shape,
                           coalesce(habitat, 'nan') AS habitat, coalesce(has_ring, 'nan') AS has_ring FROM field_specimens)
           ON class, cap_shape, habitat, has_ring INTO NAME column_name VALUE value),
codes AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INTEGER AS code
          FROM (SELECT DISTINCT column_name, value FROM l))
SELECT id, column_name, value, code FROM l JOIN codes USING (column_name, value)
