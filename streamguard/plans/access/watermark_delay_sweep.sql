WITH delays AS (
    SELECT unnest([0, 30, 60, 300, 900]) AS delay_seconds
), dated AS (
    SELECT * FROM accesses JOIN access_progress USING (delivery)
)
SELECT delay_seconds, count(name) AS dropped,
    count(DISTINCT (user_id, name, window_start)) FILTER (name IS NOT NULL) AS affected_windows,
    count(name) / nullif((SELECT count(*) FROM accesses), 0) AS dropped_share
FROM delays LEFT JOIN dated ON window_start + INTERVAL 30 SECOND <= seen_before - to_seconds(delay_seconds)
GROUP BY delay_seconds
