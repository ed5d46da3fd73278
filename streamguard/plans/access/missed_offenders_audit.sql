WITH counts AS (
    SELECT user_id, name, window_start, count(*) AS accesses,
        count(*) FILTER (seen_before IS NULL OR window_start + INTERVAL 60 SECOND > seen_before) AS on_time
    FROM accesses JOIN access_progress USING (delivery)
    GROUP BY user_id, name, window_start
)
SELECT *, CASE WHEN on_time < 10 THEN 'late' ELSE 'open' END AS reason
FROM counts
WHERE accesses >= 10 AND (on_time < 10 OR window_start + INTERVAL 60 SECOND > (SELECT max(ts) FROM accesses))
