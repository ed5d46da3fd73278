SELECT user_id, name, listed_name, count(*) AS accesses, min(ts) AS first_ts, max(ts) AS last_ts
FROM accesses
JOIN (SELECT black_id AS user_id, min(black_name) AS listed_name FROM denylist_entries GROUP BY ALL) USING (user_id)
ANTI JOIN listed USING (name)
GROUP BY ALL
