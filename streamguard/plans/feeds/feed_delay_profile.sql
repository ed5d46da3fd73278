WITH delays AS (
    SELECT 'access_lines' AS feed, arrived_at - ts AS delay FROM parsed_lines WHERE status = 'ok'
    UNION ALL
    SELECT 'behavior_messages', arrived_at - event_time FROM records
    UNION ALL
    SELECT 'word_lines', arrived_at - ts FROM word_lines WHERE ts IS NOT NULL
)
SELECT feed, delay_seconds, count(*) FILTER (epoch(delay) > delay_seconds) AS later_rows,
    later_rows / count(*) AS later_share
FROM (SELECT *, unnest([0, 5, 30, 60, 300, 900, 3600, 86400]) AS delay_seconds FROM delays)
GROUP BY feed, delay_seconds
