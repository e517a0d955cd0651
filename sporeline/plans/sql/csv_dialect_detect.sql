WITH h AS (SELECT file_id, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
           FROM upload_lines WHERE line_no = 1),
d AS (SELECT file_id, header,
             CASE WHEN len(string_split(header, ';')) > 1 THEN ';'
                  WHEN len(string_split(header, ',')) > 1 THEN ','
                  WHEN len(string_split(header, chr(9))) > 1 THEN chr(9) END AS delim FROM h),
r AS (SELECT file_id, count(*) AS data_rows FROM upload_lines
      WHERE line_no > 1 AND trim(regexp_replace(line, '\r$', '')) <> '' GROUP BY file_id)
SELECT d.file_id, CASE WHEN delim = chr(9) THEN 'tab' ELSE delim END AS delimiter,
       (CASE WHEN delim IS NULL THEN 1 ELSE len(string_split(header, delim)) END)::INTEGER AS columns,
       coalesce(r.data_rows, 0)::BIGINT AS data_rows, delim IS NOT NULL AND coalesce(r.data_rows, 0) > 0 AS accepted
FROM d LEFT JOIN r USING (file_id)
