SELECT DISTINCT partition_no, offset_no, status, product_id, views, stay, collected, bought, event_time, score
FROM parsed_messages
