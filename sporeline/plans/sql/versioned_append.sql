SELECT coalesce(data_version, 'run_0001') AS data_version, count(*)::BIGINT AS rows FROM field_specimens GROUP BY 1
