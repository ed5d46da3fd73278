WITH RECURSIVE visitors AS (
    SELECT DISTINCT user_id, name FROM accesses
), reached(name, hops, listed_name) USING KEY (name) AS (
    SELECT name, 0, name FROM listed
    UNION ALL
    SELECT other.name, min(ids.hops) + 1, min(ids.listed_name)
    FROM (
        SELECT user_id, min(hops) AS hops, min(listed_name) AS listed_name
        FROM reached JOIN visitors USING (name)
        GROUP BY user_id
    ) ids
    JOIN visitors other USING (user_id)
    WHERE other.name NOT IN (SELECT name FROM recurring.reached)
    GROUP BY other.name
)
SELECT name, hops, listed_name FROM reached WHERE hops > 0
