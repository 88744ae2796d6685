"""DDL schemas for the input tables and shared stores. BIGINT time columns are epoch seconds."""

WEB_REQUESTS_SCHEMA = "request_id BIGINT, ip STRING, event_time BIGINT, event_type STRING, url STRING, arrived_at TIMESTAMP"
TOPIC_MESSAGES_SCHEMA = (
    "partition_no BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP, payload BINARY"
)
LOG_LINES_SCHEMA = (
    "file_name STRING, line_no BIGINT, line_text STRING, landed_at TIMESTAMP"
)
OFFSET_COMMITS_SCHEMA = (
    "group_name STRING, partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
)
BLOCKLIST_WRITES_SCHEMA = "ip STRING, window_text STRING, transitions_rate INT, click_rate INT, requests_count INT, flagged_at BIGINT"
BOT_SET_WRITES_SCHEMA = "ip STRING, summary STRING, flagged_at BIGINT"
IP_LABELS_SCHEMA = "ip STRING, verdict STRING, labelled_at TIMESTAMP"
# ts is stored without a time zone. Declaring it as TIMESTAMP reads it as UTC regardless of the session time zone.
EVENTS_SCHEMA = "user_id BIGINT, ts TIMESTAMP, event_type STRING"

# Each streamed table records arrival time in one of these columns.
ARRIVAL_COLUMNS = ("arrived_at", "landed_at", "flagged_at")

# One request log record. eventTime is read as a string so that quoted numbers are preserved and fractional values
# can be rejected.
LOG_RECORD_SCHEMA = "eventTime STRING, eventType STRING, ip STRING, url STRING"

BLOCKLIST_SCHEMA = (
    "ip STRING, window_start BIGINT, requests BIGINT, clicks BIGINT, transitions BIGINT, "
    "flagged_at BIGINT, expires_at BIGINT"
)
BOT_SET_SCHEMA = "expires_at BIGINT, ip STRING, summary STRING"
MARKED_REQUESTS_SCHEMA = "id STRING, ip STRING, event_time BIGINT, event_type STRING, url STRING, is_bot BOOLEAN"
MARKED_TYPED_REQUESTS_SCHEMA = "request_id BIGINT, ip STRING, event_time BIGINT, event_type STRING, url STRING, is_bot BOOLEAN"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string from this library."""
    return [column.split()[0] for column in schema.split(",")]
