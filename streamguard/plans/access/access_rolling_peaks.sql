WITH rates AS (
    SELECT user_id, name, ts,
        count(*) OVER (
            PARTITION BY user_id, name ORDER BY epoch_us(ts) RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW
        ) AS rate,
        count(*) OVER (PARTITION BY user_id, name, window_start) AS in_window
    FROM accesses
)
SELECT user_id, name, max(rate) AS rolling_peak, min(ts) FILTER (rate >= 10) AS first_over_at,
    max(in_window) AS window_peak, max(in_window) < 10 AS missed
FROM rates
GROUP BY ALL
HAVING max(rate) >= 10
