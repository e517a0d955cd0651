SELECT file_name, count(*)::BIGINT AS lines FROM upload_lines WHERE suffix(file_name, '.csv') GROUP BY file_name
