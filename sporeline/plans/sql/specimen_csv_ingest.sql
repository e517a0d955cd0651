WITH h AS (SELECT file_id, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
           FROM upload_lines WHERE line_no = 1),
d AS (SELECT file_id, header,
             CASE WHEN len(string_split(header, ';')) > 1 THEN ';'
                  WHEN len(string_split(header, ',')) > 1 THEN ','
                  WHEN len(string_split(header, chr(9))) > 1 THEN chr(9) END AS delim FROM h),
n AS (SELECT file_id, delim, list_transform(string_split(header, delim), lambda x: CASE
        WHEN replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '-', '_') = 'does_bruise_bleed' THEN 'does_bruise_or_bleed'
        ELSE replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '-', '_') END) AS names
      FROM d WHERE delim IS NOT NULL),
src AS (SELECT DISTINCT file_id, file_name AS source_file FROM upload_lines WHERE line_no = 1),
body AS (SELECT u.file_id, u.line_no, n.names, string_split(regexp_replace(u.line, '\r$', ''), n.delim) AS fields
         FROM upload_lines u JOIN n USING (file_id)
         WHERE u.line_no > 1 AND trim(regexp_replace(u.line, '\r$', '')) <> ''),
v AS (SELECT file_id, line_no,
             map_from_entries(list_transform(range(1, len(names) + 1), lambda i: {'k': names[i],
               'v': CASE WHEN fields[i] IN ('', 'NA', 'NaN', 'nan', 'null', 'NULL', 'N/A') THEN NULL ELSE fields[i] END})) AS m
      FROM body)
SELECT v.file_id, v.line_no::INTEGER AS line_no, src.source_file,
  m['class'] AS class,
  CASE WHEN regexp_full_match(m['cap_diameter'], '[+-]?(\d+\.?\d*|\.\d+)') THEN m['cap_diameter']::DOUBLE END AS cap_diameter,
  m['cap_shape'] AS cap_shape, m['cap_surface'] AS cap_surface, m['cap_color'] AS cap_color,
  m['does_bruise_or_bleed'] AS does_bruise_or_bleed, m['gill_attachment'] AS gill_attachment,
  m['gill_spacing'] AS gill_spacing, m['gill_color'] AS gill_color,
  CASE WHEN regexp_full_match(m['stem_height'], '[+-]?(\d+\.?\d*|\.\d+)') THEN m['stem_height']::DOUBLE END AS stem_height,
  CASE WHEN regexp_full_match(m['stem_width'], '[+-]?(\d+\.?\d*|\.\d+)') THEN m['stem_width']::DOUBLE END AS stem_width,
  m['stem_root'] AS stem_root, m['stem_surface'] AS stem_surface, m['stem_color'] AS stem_color,
  m['veil_type'] AS veil_type, m['veil_color'] AS veil_color, m['has_ring'] AS has_ring, m['ring_type'] AS ring_type,
  m['spore_print_color'] AS spore_print_color, m['habitat'] AS habitat, m['season'] AS season
FROM v JOIN src USING (file_id)
