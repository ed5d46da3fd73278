WITH starts AS (
    SELECT product_id, event_time, score,
        coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 5 MINUTE, true) AS begins
    FROM records
    WINDOW in_order AS (PARTITION BY product_id ORDER BY event_time)
), spells AS (
    SELECT *, count_if(begins) OVER (PARTITION BY product_id ORDER BY event_time) AS spell FROM starts
)
SELECT product_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
    count(*) AS records, sum(score) AS sum_score, avg(score) AS avg_score
FROM spells
GROUP BY product_id, spell
