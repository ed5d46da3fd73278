SELECT a.user_id, a.name, a.ts, a.delivery
FROM accesses a
ASOF LEFT JOIN decisions d ON a.name = d.name AND a.delivery + INTERVAL 10 MINUTE > d.changed_at
WHERE NOT coalesce(d.added, a.name IN (SELECT name FROM listed))
