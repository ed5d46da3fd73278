WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, word, count(*) AS occurrences
    FROM words
    WHERE ts IS NOT NULL AND word <> ''
    GROUP BY ALL
), lifts AS (
    SELECT *, (occurrences / sum(occurrences) OVER (PARTITION BY word))
        / (sum(occurrences) OVER (PARTITION BY window_start) / sum(occurrences) OVER ()) AS lift
    FROM counts
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, occurrences DESC, word))::INTEGER AS place,
    word, occurrences, lift
FROM lifts
WHERE occurrences >= 10
QUALIFY place <= 10
