-- A state is kept for good from the first tick that another follows in time. Before that, each tick is a state.
WITH followed AS (
    SELECT *, coalesce(lead(tick) OVER in_order <= tick + INTERVAL 5 MINUTE, false) AS in_time
    FROM product_ticks
    WINDOW in_order AS (PARTITION BY product_id ORDER BY tick)
), states AS (
    SELECT *, CASE WHEN NOT bool_or(in_time) OVER (PARTITION BY product_id ORDER BY tick) THEN tick END AS lone_tick
    FROM followed
), messages AS (
    SELECT product_id, time_bucket(INTERVAL 30 MINUTE, tick, INTERVAL 2 MINUTE) AS window_start, now_data,
        sum(now_data) OVER (PARTITION BY product_id, lone_tick ORDER BY tick) AS avg_data,
        strftime(timezone('UTC', window_start), '[%Y-%m-%d %H:%M:%S, ')
            || strftime(timezone('UTC', window_start + INTERVAL 30 MINUTE), '%Y-%m-%d %H:%M:%S]') AS span
    FROM states
    QUALIFY row_number() OVER (PARTITION BY product_id, window_start ORDER BY tick DESC) = 1
)
SELECT product_id, window_start, now_data, avg_data,
    json_object('window', span, 'key', product_id)::VARCHAR AS msg_key,
    json_object('window', span, 'key', product_id, 'avg', avg_data::VARCHAR, 'now', now_data::VARCHAR)::VARCHAR
        AS msg_value
FROM messages
