SELECT user_id AS black_id, name AS black_name, min(window_start) AS first_window
FROM breaches ANTI JOIN listed USING (name)
GROUP BY ALL
UNION ALL
SELECT black_id, black_name, NULL FROM denylist_entries
