SELECT product_id, window_start, sum(score) AS now_data, sum(sum(score)) OVER so_far AS avg_data,
    sum(sum(score)) OVER so_far / sum(count(*)) OVER so_far AS mean_score,
    min(min(event_time)) OVER (PARTITION BY product_id) AS first_time
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start FROM records)
GROUP BY product_id, window_start
WINDOW so_far AS (PARTITION BY product_id ORDER BY window_start)
