SELECT name AS black_name,
    name IN (SELECT line FROM denylist_lines) AS in_file, name IN (SELECT name FROM listed) AS in_table,
    count(ts) AS blocked, count(DISTINCT user_id) AS user_ids, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT name FROM listed UNION SELECT line FROM denylist_lines) LEFT JOIN accesses USING (name)
WHERE name <> ''
GROUP BY name
