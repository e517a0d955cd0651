SELECT 'field_specimens' AS table_name, true AS "exists", count(*)::BIGINT AS rows, count(*) > 0 AS has_rows FROM field_specimens
UNION ALL SELECT 'labelled_records', true, count(*)::BIGINT, count(*) > 0 FROM labelled_records
UNION ALL SELECT 'prediction_log', true, count(*)::BIGINT, count(*) > 0 FROM prediction_log
UNION ALL SELECT 'split_members', true, count(*)::BIGINT, count(*) > 0 FROM split_members
UNION ALL SELECT 'cleaned_features', false, NULL::BIGINT, false
