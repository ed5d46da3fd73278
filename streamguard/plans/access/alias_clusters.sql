WITH RECURSIVE visitors AS (
    SELECT DISTINCT user_id, name FROM accesses
), labels(user_id, cluster_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM visitors
    UNION ALL
    SELECT known.user_id, min(names.cluster_id)
    FROM (SELECT name, min(cluster_id) AS cluster_id FROM labels JOIN visitors USING (user_id) GROUP BY name) names
    JOIN visitors USING (name)
    JOIN recurring.labels known USING (user_id)
    WHERE names.cluster_id < known.cluster_id
    GROUP BY known.user_id
)
SELECT user_id, name, cluster_id,
    count(DISTINCT user_id) OVER (PARTITION BY cluster_id) AS cluster_ids,
    count(DISTINCT name) OVER (PARTITION BY cluster_id) AS cluster_names
FROM visitors JOIN labels USING (user_id)
