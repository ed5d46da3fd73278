SELECT hex(msg_value) AS value_hex FROM behavior_messages
