WITH h AS (SELECT file_id, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
           FROM upload_lines WHERE line_no = 1),
commas AS (SELECT file_id, string_split(header, ',') AS names FROM h WHERE len(string_split(header, ',')) > 1),
body AS (SELECT u.file_id, u.line_no, string_split(regexp_replace(u.line, '\r$', ''), ',') AS fields
         FROM upload_lines u JOIN commas USING (file_id)
         WHERE u.line_no > 1 AND trim(regexp_replace(u.line, '\r$', '')) <> ''),
cells AS (SELECT b.file_id, b.line_no, unnest(c.names) AS column_name,
                 unnest(range(1, len(c.names) + 1)) AS i, b.fields
          FROM body b JOIN commas c USING (file_id)),
vals AS (SELECT file_id, line_no, column_name,
                CASE WHEN fields[i] IN ('', 'NA', 'NaN', 'nan', 'null', 'NULL', 'N/A') THEN NULL ELSE fields[i] END AS value
         FROM cells),
types AS (SELECT file_id, column_name,
                 bool_and(coalesce(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)'), true)) AS num
          FROM vals GROUP BY file_id, column_name)
SELECT v.file_id, v.line_no, v.column_name, v.value, CASE WHEN t.num THEN 'double' ELSE 'string' END AS inferred_type
FROM vals v JOIN types t USING (file_id, column_name)
