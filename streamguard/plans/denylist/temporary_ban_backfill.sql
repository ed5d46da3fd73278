WITH RECURSIVE bans AS (
    SELECT name, min(window_start) + INTERVAL 30 SECOND AS ban_start, 1 AS ban_no
    FROM breaches ANTI JOIN listed USING (name)
    GROUP BY name
    UNION ALL
    SELECT bans.name, min(window_start) + INTERVAL 30 SECOND, ban_no + 1
    FROM bans JOIN breaches ON breaches.name = bans.name AND window_start >= ban_start + INTERVAL 5 MINUTE
    GROUP BY bans.name, ban_no
)
SELECT bans.name, ban_start, ban_start + INTERVAL 5 MINUTE AS ban_end, ban_no, count(ts) AS blocked
FROM bans
LEFT JOIN accesses ON accesses.name = bans.name AND ts >= ban_start AND ts < ban_start + INTERVAL 5 MINUTE
GROUP BY bans.name, ban_start, ban_no
