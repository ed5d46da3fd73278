SELECT a.name, count(*) FILTER (added) AS wrongly_passed, count(*) FILTER (NOT added) AS wrongly_blocked,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM accesses a ASOF JOIN decisions d ON a.name = d.name AND a.ts >= d.changed_at
WHERE added <> (a.name IN (SELECT name FROM listed))
GROUP BY a.name
