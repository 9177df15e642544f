SELECT DISTINCT log_id, source_file, line FROM access_log
