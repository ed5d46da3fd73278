SELECT DISTINCT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end, product_id
FROM records
