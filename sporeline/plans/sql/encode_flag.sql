WITH m AS (SELECT lower(does_bruise_or_bleed) AS b, lower(has_ring) AS h FROM field_specimens),
k AS (SELECT count(*) FILTER (WHERE b IN ('t', 'true', 'yes', 'y', '1')) AS b1, count(*) FILTER (WHERE b IN ('f', 'false', 'no', 'n', '0')) AS b0,
             count(*) FILTER (WHERE h IN ('t', 'true', 'yes', 'y', '1')) AS h1, count(*) FILTER (WHERE h IN ('f', 'false', 'no', 'n', '0')) AS h0 FROM m)
SELECT id,
  CASE WHEN lower(does_bruise_or_bleed) IN ('t', 'true', 'yes', 'y', '1') THEN 1
       WHEN lower(does_bruise_or_bleed) IN ('f', 'false', 'no', 'n', '0') THEN 0
       WHEN b1 > b0 THEN 1 ELSE 0 END AS does_bruise_or_bleed_encoded,
  CASE WHEN lower(has_ring) IN ('t', 'true', 'yes', 'y', '1') THEN 1
       WHEN lower(has_ring) IN ('f', 'false', 'no', 'n', '0') THEN 0
       WHEN h1 > h0 THEN 1 ELSE 0 END AS has_ring_encoded
FROM field_specimens, k
