WITH counts AS (
    SELECT name IN (SELECT name FROM listed) AS listed, count(*) AS accesses
    FROM accesses
    GROUP BY user_id, name, window_start
)
SELECT listed, permille, count(*) AS visitor_windows,
    list(accesses ORDER BY accesses)[(count(*) * permille + 999) // 1000] AS accesses
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM counts)
GROUP BY listed, permille
