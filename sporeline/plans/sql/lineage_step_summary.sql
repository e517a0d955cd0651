WITH latest AS (
  SELECT experiment_id, processing_step,
         arg_max({'i': input_records, 'o': output_records, 't': processing_time, 's': status}, (created_at, id)) AS r
  FROM lineage_log GROUP BY ALL),
f AS (SELECT experiment_id, bool_or(status = 'failed') AS failed_run FROM lineage_log GROUP BY experiment_id)
SELECT experiment_id, processing_step, r.i AS rows_in, r.o AS rows_out, r.i - r.o AS rows_dropped,
       r.t::DOUBLE AS seconds, r.s AS status, failed_run
FROM latest JOIN f USING (experiment_id)
