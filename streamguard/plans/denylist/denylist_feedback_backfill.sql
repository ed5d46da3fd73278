SELECT user_id, name, ts
FROM accesses
ANTI JOIN listed USING (name)
LEFT JOIN (SELECT name, min(window_start) + INTERVAL 60 SECOND AS banned_from FROM breaches GROUP BY name)
    USING (name)
WHERE banned_from IS NULL OR ts < banned_from
