SELECT user_id, name, window_start, product_id, count(*) AS records, sum(score) AS sum_score
FROM breaches
JOIN records ON sender = name AND event_time >= window_start AND event_time < window_start + INTERVAL 5 MINUTE
GROUP BY ALL
