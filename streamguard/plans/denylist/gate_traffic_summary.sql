WITH outcomes AS (
    SELECT time_bucket(INTERVAL 30 SECOND, arrived_at) AS window_start, user_id, name,
        CASE
            WHEN status <> 'ok' THEN 'invalid'
            WHEN name IN (SELECT name FROM listed UNION SELECT line FROM denylist_lines) THEN 'blocked'
            ELSE 'passed'
        END AS outcome
    FROM parsed_lines
)
SELECT window_start, count(*) AS total_lines,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'blocked') AS blocked,
    count(*) FILTER (outcome = 'passed') AS passed,
    count(DISTINCT (user_id, name)) FILTER (outcome = 'passed') AS passed_visitors,
    blocked / nullif(blocked + passed, 0) AS blocked_share
FROM outcomes
GROUP BY window_start
