WITH windows AS (
    SELECT product_id, score,
        time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM records
)
SELECT product_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS records, sum(score) AS sum_score, avg(score) AS avg_score
FROM windows
GROUP BY ALL
