SELECT feed, time_bucket(INTERVAL 10 MINUTE, arrived_at) AS delivery,
    count(*) AS total_rows,
    count(*) FILTER (status IN ('missing', 'not_utf8', 'field_count')) AS shape_faults,
    count(*) FILTER (status IN ('bad_id', 'bad_number', 'bad_time')) AS value_faults,
    min(arrived_at) FILTER (status <> 'ok') AS first_fault_at,
    bool_and(status = 'ok') AS accepted
FROM (
    SELECT 'access_lines' AS feed, arrived_at, status FROM parsed_lines
    UNION ALL
    SELECT 'behavior_messages', arrived_at, status FROM parsed_messages
)
GROUP BY ALL
