WITH arrivals AS (
    SELECT 'access_lines' AS feed, arrived_at, strlen(line) AS bytes FROM access_lines
    UNION ALL
    SELECT 'behavior_messages', arrived_at, octet_length(msg_value) FROM behavior_messages
    UNION ALL
    SELECT 'word_lines', arrived_at, strlen(line) FROM word_lines
), batches AS (
    SELECT feed, trigger_seconds, time_bucket(to_seconds(trigger_seconds), arrived_at) AS batch_start,
        count(*) AS size, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM (SELECT *, unnest([1, 5, 30, 60]) AS trigger_seconds FROM arrivals)
    GROUP BY ALL
)
SELECT feed, trigger_seconds, count(*) AS batches,
    list(size ORDER BY size)[(count(*) + 1) // 2] AS median_rows,
    list(size ORDER BY size)[(99 * count(*) + 99) // 100] AS p99_rows,
    max(size) AS max_rows, first(batch_start ORDER BY size DESC, batch_start) AS peak_at, max(bytes) AS max_bytes
FROM batches
GROUP BY feed, trigger_seconds
