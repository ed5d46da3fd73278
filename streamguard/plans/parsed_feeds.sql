-- The raw tables, parsed. Every other statement builds on these.
WITH line_fields AS (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS fields FROM access_lines
), line_ids AS (
    SELECT *, try_cast(regexp_extract(fields[1], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS id
    FROM line_fields
), parsed_lines AS (
    SELECT line, ts, arrived_at,
        CASE
            WHEN line IS NULL OR ts IS NULL THEN 'missing'
            WHEN len(fields) <> 2 THEN 'field_count'
            WHEN id IS NULL THEN 'bad_id'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN id END AS user_id,
        CASE WHEN status = 'ok' THEN fields[2] END AS name
    FROM line_ids
), accesses AS (
    SELECT user_id, name, ts,
        time_bucket(INTERVAL 30 SECOND, ts) AS window_start,
        time_bucket(INTERVAL 10 MINUTE, arrived_at) AS delivery
    FROM parsed_lines
    WHERE status = 'ok'
), access_progress AS (
    SELECT delivery,
        max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before,
        max(max(ts)) OVER (ORDER BY delivery) AS seen_after
    FROM accesses
    GROUP BY delivery
), breaches AS (
    SELECT user_id, name, window_start, count(*) AS accesses FROM accesses GROUP BY ALL HAVING count(*) >= 10
), message_fields AS (
    SELECT *, string_split(try(decode(msg_value)), '::') AS fields FROM behavior_messages
), message_values AS (
    SELECT *,
        list_transform(fields[2:5], lambda field: try_cast(regexp_extract(
            field, '^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$', 1
        ) AS DOUBLE)) AS numbers,
        try_cast(regexp_extract(fields[6], '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS BIGINT) AS millis
    FROM message_fields
), parsed_messages AS (
    SELECT partition_no, offset_no, msg_key, msg_value, arrived_at,
        CASE
            WHEN msg_value IS NULL THEN 'missing'
            WHEN fields IS NULL THEN 'not_utf8'
            WHEN len(fields) < 6 OR fields[6] = '' OR len(list_filter(fields[7:], lambda field: field <> '')) > 0
                THEN 'field_count'
            WHEN len(list_filter(numbers, lambda number: isfinite(number))) < 4 THEN 'bad_number'
            WHEN millis BETWEEN 0 AND 253402300799999 THEN 'ok'
            ELSE 'bad_time'
        END AS status,
        CASE WHEN status = 'ok' THEN fields[1] END AS product_id,
        CASE WHEN status = 'ok' THEN numbers[1] END AS views,
        CASE WHEN status = 'ok' THEN numbers[2] END AS stay,
        CASE WHEN status = 'ok' THEN numbers[3] END AS collected,
        CASE WHEN status = 'ok' THEN numbers[4] END AS bought,
        make_timestamptz(CASE WHEN status = 'ok' THEN millis END * 1000) AS event_time,
        0.8::DOUBLE * views + 0.6::DOUBLE * stay + collected + bought AS score
    FROM message_values
), records AS (
    SELECT *, try(decode(msg_key)) AS sender FROM parsed_messages WHERE status = 'ok'
), product_ticks AS (
    SELECT product_id, time_bucket(INTERVAL 5 SECOND, arrived_at) AS tick,
        sum(score) AS now_data, min(event_time) AS earliest
    FROM records
    GROUP BY ALL
), words AS (
    SELECT ts, unnest(string_split(rtrim(line, ','), ',')) AS word
    FROM word_lines
    WHERE line = '' OR rtrim(line, ',') <> ''
), listed AS (
    SELECT DISTINCT black_name AS name FROM denylist_entries WHERE black_name IS NOT NULL
), changes AS (
    SELECT DISTINCT * FROM denylist_changes
    WHERE black_name IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('add', 'remove')
), decisions AS (
    SELECT black_name AS name, changed_at, arg_max(change_kind, change_id) = 'add' AS added
    FROM changes
    GROUP BY ALL
)
