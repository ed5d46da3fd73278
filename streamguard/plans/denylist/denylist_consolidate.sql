SELECT black_name, min(black_id) AS black_id,
    count(*) FILTER (source = 'file') AS file_rows, count(*) FILTER (source = 'table') AS table_rows
FROM (
    SELECT black_name, black_id, 'table' AS source FROM denylist_entries
    UNION ALL
    SELECT line, NULL, 'file' FROM denylist_lines
)
WHERE black_name <> ''
GROUP BY black_name
