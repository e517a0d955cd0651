WITH h AS (SELECT file_id, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
           FROM upload_lines WHERE line_no = 1),
d AS (SELECT file_id, header,
             CASE WHEN len(string_split(header, ';')) > 1 THEN ';'
                  WHEN len(string_split(header, ',')) > 1 THEN ','
                  WHEN len(string_split(header, chr(9))) > 1 THEN chr(9) END AS delim FROM h),
f AS (SELECT file_id, unnest(CASE WHEN delim IS NULL THEN [header] ELSE string_split(header, delim) END) AS raw_name,
             generate_subscripts(CASE WHEN delim IS NULL THEN [header] ELSE string_split(header, delim) END, 1) AS position
      FROM d),
s AS (SELECT file_id, position::INTEGER AS position, raw_name,
             replace(lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), '-', '_') AS style_a,
             regexp_replace(regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{N}_]+', '_', 'g'), '^_+|_+$', '', 'g') AS style_b,
             replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '-', '_') AS style_c
      FROM f)
SELECT *, count(*) OVER (PARTITION BY file_id, style_a) > 1 AS collides FROM s
