WITH windows AS (
    SELECT user_id, name,
        time_bucket(INTERVAL 10 SECOND, ts, INTERVAL 5 SECOND) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM accesses
)
SELECT user_id, name, window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS accesses
FROM windows
GROUP BY ALL
HAVING count(*) >= 10
