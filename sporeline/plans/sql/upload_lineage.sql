WITH l AS (SELECT DISTINCT ON (run_id, source_file, processing_step) * FROM ingest_lineage
           ORDER BY run_id, source_file, processing_step, created_at DESC, id DESC)
SELECT run_id, source_file, max(output_records) FILTER (processing_step = 'read') AS rows_read,
       max(output_records) FILTER (processing_step = 'validate') AS rows_accepted,
       max(input_records - output_records) FILTER (processing_step = 'validate') AS rows_rejected,
       max(output_records) FILTER (processing_step = 'store') AS rows_stored
FROM l GROUP BY ALL
