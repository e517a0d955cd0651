WITH l AS (SELECT col, v FROM (SELECT cap_surface, gill_attachment, ring_type FROM field_specimens)
           UNPIVOT (v FOR col IN (cap_surface, gill_attachment, ring_type))),
obs AS (SELECT col, v, count(*) AS n FROM l WHERE trim(v) NOT IN ('', 'nan', '?') GROUP BY ALL),
cum AS (SELECT col, v, sum(n) OVER (PARTITION BY col ORDER BY v COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi,
               sum(n) OVER (PARTITION BY col) AS total FROM obs),
rng AS (SELECT col, v, hi - n AS lo, hi, total FROM cum JOIN obs USING (col, v)),
cells AS (SELECT id, 'cap_surface' AS col, cap_surface AS v FROM field_specimens
          UNION ALL SELECT id, 'gill_attachment', gill_attachment FROM field_specimens
          UNION ALL SELECT id, 'ring_type', ring_type FROM field_specimens),
draws AS (SELECT c.id, c.col, c.v,
                 c.v IS NULL OR trim(c.v) IN ('', 'nan', '?') AS missing,
                 ('0x' || substr(md5('42:' || c.col || ':' || c.id::VARCHAR), 1, 13))::BIGINT::DOUBLE / 4503599627370496.0 AS u
          FROM cells c),
filled AS (SELECT d.id, d.col,
                  CASE WHEN NOT d.missing THEN d.v
                       ELSE coalesce((SELECT r.v FROM rng r WHERE r.col = d.col
                                        AND floor(d.u * r.total) >= r.lo AND floor(d.u * r.total) < r.hi), 'Unknown') END AS v
           FROM draws d)
SELECT id, max(v) FILTER (WHERE col = 'cap_surface') AS cap_surface,
       max(v) FILTER (WHERE col = 'gill_attachment') AS gill_attachment,
       max(v) FILTER (WHERE col = 'ring_type') AS ring_type
FROM filled GROUP BY id
