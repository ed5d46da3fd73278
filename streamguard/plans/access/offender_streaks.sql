WITH starts AS (
    SELECT *, window_start - INTERVAL 30 SECOND IS DISTINCT FROM
        lag(window_start) OVER (PARTITION BY user_id, name ORDER BY window_start) AS begins
    FROM breaches
), runs AS (
    SELECT *, count_if(begins) OVER (PARTITION BY user_id, name ORDER BY window_start) AS run FROM starts
)
SELECT user_id, name, min(window_start) AS streak_start, max(window_start) + INTERVAL 30 SECOND AS streak_end,
    count(*) AS flagged_windows, sum(accesses)::BIGINT AS accesses, max(accesses) AS peak
FROM runs
GROUP BY user_id, name, run
