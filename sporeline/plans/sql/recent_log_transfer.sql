SELECT * EXCLUDE (record_id) FROM prediction_log
WHERE created_at > TIMESTAMPTZ '2024-06-29 00:00:00+00' AND created_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
