WITH bans AS (
    SELECT name, min(window_start) + INTERVAL 60 SECOND AS banned_from
    FROM breaches ANTI JOIN listed USING (name)
    GROUP BY name
), offenders AS (
    SELECT DISTINCT user_id, name, true AS offended FROM breaches
)
SELECT name, banned_from, count(*) FILTER (ts < banned_from) AS passed, count(*) FILTER (ts >= banned_from) AS blocked,
    count(DISTINCT user_id) FILTER (ts >= banned_from AND offended IS NULL) AS bystanders,
    count(*) FILTER (ts >= banned_from AND offended IS NULL) AS bystanders_blocked
FROM accesses JOIN bans USING (name) LEFT JOIN offenders USING (user_id, name)
GROUP BY name, banned_from
