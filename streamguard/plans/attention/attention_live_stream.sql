-- A state is kept for good from the first tick that another follows in time. Before that, each tick is a state.
WITH followed AS (
    SELECT *, coalesce(lead(tick) OVER in_order <= tick + INTERVAL 30 SECOND, false) AS in_time
    FROM product_ticks
    WINDOW in_order AS (PARTITION BY product_id ORDER BY tick)
), states AS (
    SELECT *, CASE WHEN NOT bool_or(in_time) OVER (PARTITION BY product_id ORDER BY tick) THEN tick END AS lone_tick
    FROM followed
)
SELECT product_id, tick, now_data, sum(now_data) OVER state AS avg_data, first(earliest) OVER state AS first_time,
    false AS expired
FROM states
WINDOW state AS (PARTITION BY product_id, lone_tick ORDER BY tick)
UNION ALL
SELECT product_id, lone_tick + INTERVAL 30 SECOND, 0, 0, NULL, true
FROM states
WHERE lone_tick + INTERVAL 30 SECOND < (SELECT max(tick) FROM product_ticks)
