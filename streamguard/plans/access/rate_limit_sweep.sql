WITH settings AS (
    SELECT window_seconds, unnest([5, 10, 20, 50]) AS access_limit FROM unnest([5, 30, 60]) t(window_seconds)
), counts AS (
    SELECT seconds, user_id, name, time_bucket(to_seconds(seconds), ts), count(*) AS accesses
    FROM (SELECT *, unnest([5, 30, 60]) AS seconds FROM accesses)
    GROUP BY ALL
)
SELECT window_seconds, access_limit, count(name) AS flagged_windows,
    count(DISTINCT (user_id, name)) FILTER (name IS NOT NULL) AS flagged_visitors,
    count(DISTINCT (user_id, name)) FILTER (name IN (SELECT name FROM listed)) AS listed_visitors
FROM settings LEFT JOIN counts ON seconds = window_seconds AND accesses >= access_limit
GROUP BY window_seconds, access_limit
