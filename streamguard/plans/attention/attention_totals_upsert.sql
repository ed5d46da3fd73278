WITH deliveries AS (
    SELECT product_id, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS delivery,
        sum(score) AS score, count(*) AS size, min(event_time) AS earliest
    FROM records
    GROUP BY ALL
)
SELECT product_id, max(delivery) AS last_delivery, arg_max(score, delivery) AS now_data, sum(score) AS avg_data,
    sum(size)::BIGINT AS records, arg_min(earliest, delivery) AS first_time
FROM deliveries
GROUP BY product_id
