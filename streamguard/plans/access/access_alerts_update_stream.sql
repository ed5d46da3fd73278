SELECT user_id, name, window_start, delivery,
    (sum(count(*)) OVER (PARTITION BY user_id, name, window_start ORDER BY delivery))::BIGINT AS accesses
FROM accesses a JOIN access_progress USING (delivery)
WHERE seen_before IS NULL OR window_start + INTERVAL 60 SECOND > seen_before
GROUP BY user_id, name, window_start, delivery
QUALIFY accesses >= 10
