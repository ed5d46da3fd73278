WITH starts AS (
    SELECT *, coalesce(tick > lag(tick) OVER in_order + INTERVAL 5 MINUTE, true) AS begins
    FROM product_ticks
    WINDOW in_order AS (PARTITION BY product_id ORDER BY tick)
), states AS (
    SELECT *, count_if(begins) OVER (PARTITION BY product_id ORDER BY tick) AS state FROM starts
)
SELECT product_id, min(tick) AS first_tick, max(tick) AS last_tick, arg_max(states.now_data, tick) AS now_data,
    sum(states.now_data) AS avg_data, arg_min(earliest, tick) AS first_time, count(*) > 1 AS updated,
    max(tick) + INTERVAL 5 MINUTE < (SELECT max(tick) FROM product_ticks) AS expired
FROM states
GROUP BY product_id, state
