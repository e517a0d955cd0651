WITH h AS (SELECT file_id, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
           FROM upload_lines WHERE line_no = 1),
semis AS (SELECT file_id, string_split(header, ';') AS raw FROM h WHERE len(string_split(header, ';')) > 1),
names AS (SELECT file_id, list_transform(raw, lambda x: CASE
            WHEN replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '-', '_') = 'does_bruise_bleed' THEN 'does_bruise_or_bleed'
            ELSE replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '-', '_') END) AS names FROM semis),
body AS (SELECT u.file_id, u.line_no, string_split(regexp_replace(u.line, '\r$', ''), ';') AS fields
         FROM upload_lines u JOIN semis USING (file_id)
         WHERE u.line_no > 1 AND trim(regexp_replace(u.line, '\r$', '')) <> ''),
padded AS (SELECT b.file_id, b.line_no,
                  list_transform(range(1, greatest(len(b.fields), len(n.names)) + 1),
                                 lambda i: coalesce(b.fields[i], '')) AS fields
           FROM body b JOIN names n USING (file_id)),
quoted AS (SELECT file_id, line_no,
                  array_to_string(list_transform(fields, lambda f: CASE WHEN contains(f, ',') OR contains(f, '"')
                                                                     THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',') AS line
           FROM padded)
SELECT file_id, 1 AS out_line_no,
       array_to_string(list_transform(names, lambda f: CASE WHEN contains(f, ',') OR contains(f, '"')
                                                       THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',') AS line
FROM names
UNION ALL
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) + 1)::INTEGER, line FROM quoted
