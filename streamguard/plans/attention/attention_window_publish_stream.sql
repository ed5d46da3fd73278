WITH windows AS (
    SELECT product_id, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
        avg(score) AS avg_score, sum(score) AS sum_score
    FROM records
    GROUP BY ALL
), messages AS (
    SELECT *, strftime(timezone('UTC', window_start), '[%Y-%m-%d %H:%M:%S, ')
        || strftime(timezone('UTC', window_start + INTERVAL 30 SECOND), '%Y-%m-%d %H:%M:%S]') AS span
    FROM windows
)
SELECT product_id, window_start, avg_score, sum_score,
    json_object('window', span, 'key', product_id)::VARCHAR AS msg_key,
    json_object('window', span, 'key', product_id, 'avg', avg_score::VARCHAR, 'now', sum_score::VARCHAR)::VARCHAR
        AS msg_value
FROM messages
