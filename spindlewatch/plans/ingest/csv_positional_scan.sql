SELECT * EXCLUDE (in_day_file) FROM positional_rows WHERE in_day_file
