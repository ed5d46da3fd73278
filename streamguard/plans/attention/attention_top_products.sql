WITH sums AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, product_id,
        sum(score) AS sum_score, count(*) AS records
    FROM records
    GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY round(sum_score, 4) DESC, product_id))::INTEGER AS place,
    product_id, sum_score, records
FROM sums
QUALIFY place <= 10
