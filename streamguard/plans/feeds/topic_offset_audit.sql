WITH offsets AS (
    SELECT partition_no, offset_no, count(*) AS copies,
        coalesce(offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1, 0) AS absent
    FROM behavior_messages
    GROUP BY partition_no, offset_no
)
SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS messages,
    sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (absent > 0) AS gaps,
    sum(absent)::BIGINT AS missing_offsets, max(absent) AS longest_gap
FROM offsets
GROUP BY ALL
