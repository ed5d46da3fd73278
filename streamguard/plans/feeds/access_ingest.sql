SELECT line, ts, arrived_at, status, user_id, name FROM parsed_lines
