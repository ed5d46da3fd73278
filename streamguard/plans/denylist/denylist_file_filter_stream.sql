SELECT id AS user_id, fields[2] AS name
FROM line_ids
WHERE len(fields) = 2 AND id IS NOT NULL AND fields[2] NOT IN (SELECT line FROM denylist_lines)
