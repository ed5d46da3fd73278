WITH gaps AS (
    SELECT user_id, name, ts,
        epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id, name ORDER BY ts) AS gap,
        CASE WHEN gap <= 300000000 THEN gap END AS pause
    FROM accesses ANTI JOIN listed USING (name)
), visits AS (
    SELECT *, count_if(pause IS NULL) OVER (PARTITION BY user_id, name ORDER BY ts) AS visit FROM gaps
)
SELECT user_id, name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS accesses,
    min(pause) AS min_gap_us, max(pause) AS max_gap_us
FROM visits
GROUP BY user_id, name, visit
