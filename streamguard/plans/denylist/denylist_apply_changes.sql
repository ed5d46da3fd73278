SELECT black_name, black_id, changed_at
FROM changes
QUALIFY row_number() OVER (PARTITION BY black_name ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind = 'add'
UNION ALL
SELECT black_name, min(black_id), NULL
FROM denylist_entries ANTI JOIN changes USING (black_name)
WHERE black_name IS NOT NULL
GROUP BY black_name
