SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS occurrences
FROM (SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, word FROM words WHERE ts IS NOT NULL)
GROUP BY ALL
