WITH counts AS (
    SELECT time_bucket(INTERVAL 5 SECOND, ts) AS window_start, word, count(*) AS occurrences
    FROM words
    WHERE ts IS NOT NULL AND word <> ''
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word))::INTEGER AS place,
    word, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY window_start) AS share
FROM counts
QUALIFY place <= 10
