WITH counts AS (
    SELECT user_id, name, window_start, count(*) AS accesses
    FROM accesses JOIN access_progress USING (delivery)
    WHERE seen_before IS NULL OR window_start + INTERVAL 60 SECOND > seen_before
    GROUP BY ALL
)
SELECT user_id, name, window_start, accesses, min(delivery) AS delivery
FROM counts JOIN access_progress ON window_start + INTERVAL 60 SECOND <= seen_after
GROUP BY ALL
