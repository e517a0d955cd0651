WITH l AS (UNPIVOT (SELECT * EXCLUDE (id, cap_diameter, stem_height, stem_width, created_at) FROM field_specimens)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS count FROM l GROUP BY ALL)
SELECT column_name, value, count::BIGINT AS count, count::DOUBLE / sum(count) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE "C")::INTEGER AS rank
FROM c
