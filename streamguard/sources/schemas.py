"""Schemas for the raw feeds and denylists."""

LINE_SCHEMA = "line string, ts timestamp, arrived_at timestamp"
MESSAGE_SCHEMA = "offset_no bigint, partition_no bigint, msg_key binary, msg_value binary, arrived_at timestamp"
DENYLIST_ENTRY_SCHEMA = "black_id bigint, black_name string"
DENYLIST_CHANGE_SCHEMA = "change_id bigint, black_id bigint, black_name string, change_kind string, changed_at timestamp"

TABLE_SCHEMAS = {
    "access_lines": LINE_SCHEMA,
    "behavior_messages": MESSAGE_SCHEMA,
    "word_lines": LINE_SCHEMA,
    "denylist_lines": "line string",
    "denylist_entries": DENYLIST_ENTRY_SCHEMA,
    "denylist_changes": DENYLIST_CHANGE_SCHEMA,
}
