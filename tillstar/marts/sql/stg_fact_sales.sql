SELECT * EXCLUDE (received_at) REPLACE (is_valid::INT AS is_valid) FROM identified_lines
