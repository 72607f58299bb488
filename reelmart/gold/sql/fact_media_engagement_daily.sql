SELECT * EXCLUDE (file_path) FROM daily_rows
