WITH sent AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, product_id, sender,
        count(*) AS records, sum(score) AS sum_score
    FROM records
    GROUP BY ALL
), shares AS (
    SELECT *, records / sum(records) OVER (PARTITION BY window_start, product_id) AS share FROM sent
)
SELECT *, sender IN (SELECT name FROM listed) AS listed
FROM shares
WHERE sender IS NOT NULL AND records >= 10 AND share > 0.5
