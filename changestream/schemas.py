"""Schema definitions for the datasets that the library reads or writes."""

EVENT_FIELDS = ("id", "type", "title", "user", "bot", "namespace", "timestamp")
INTEGER_FIELDS = ("id", "namespace", "timestamp")

# Columns that sort topic messages in arrival order.
ARRIVAL_ORDER = ("arrived_at", "msg_partition", "msg_offset")

# Composite key of a page. A null namespace is a valid key value.
PAGE_KEY_COLUMNS = ("namespace", "title")

EVENT = "id BIGINT, type STRING, title STRING, user STRING, bot STRING, namespace BIGINT, timestamp BIGINT"
EVENT_AS_TEXT = ", ".join(f"{name} STRING" for name in EVENT_FIELDS)
DELIVERED_EVENT = f"arrival_id BIGINT, arrived_at TIMESTAMP, {EVENT}"

FEED_LINE = "line_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, value STRING"
FEED_REJECT = "line_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, payload STRING, reason STRING"

MESSAGE_POSITION = "msg_partition BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP"
MESSAGE = f"{MESSAGE_POSITION}, value BINARY"
MESSAGE_REJECT = f"{MESSAGE}, reason STRING"

SCAN_REPLY = "reply_id BIGINT, body STRING"
LABEL = "namespace BIGINT, label STRING, description STRING, type STRING"

WINDOW_COUNT = "window_start TIMESTAMP, window_end TIMESTAMP, namespace BIGINT, change_count BIGINT"
NESTED_WINDOW_COUNT = "namespace BIGINT, time_window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, change_count BIGINT"
BURST_FLAG = "user STRING, window_start TIMESTAMP, window_end TIMESTAMP, user_edit_count BIGINT, anomaly BOOLEAN"

# Schemas of the tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "change_events": DELIVERED_EVENT,
    "topic_messages": MESSAGE,
    "feed_lines": FEED_LINE,
    "raw_store_scans": SCAN_REPLY,
    "counts_store_scans": SCAN_REPLY,
    "archived_counts": NESTED_WINDOW_COUNT,
    "archived_anomalies": BURST_FLAG,
    "namespace_labels": LABEL,
}
