SELECT partition_no, offset_no, arrived_at, product_id, event_time, score
FROM records
QUALIFY row_number() OVER (PARTITION BY msg_key, msg_value ORDER BY arrived_at, partition_no, offset_no) = 1
