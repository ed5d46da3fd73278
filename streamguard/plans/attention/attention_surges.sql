WITH sums AS (
    SELECT product_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, round(sum(score), 4) AS score
    FROM records
    GROUP BY ALL
)
SELECT later.product_id, later.window_start, later.score AS sum_score, earlier.score AS previous_score,
    later.score / earlier.score AS growth
FROM sums later
JOIN sums earlier
    ON earlier.product_id = later.product_id AND earlier.window_start + INTERVAL 5 MINUTE = later.window_start
WHERE earlier.score > 0 AND later.score::DECIMAL(30, 4) >= 3 * earlier.score::DECIMAL(30, 4)
