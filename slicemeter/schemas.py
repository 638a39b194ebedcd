"""Column names and declared schemas of the tables that the library reads and writes."""

# The tags that identify a network slice. Adding the event type gives the series key.
SLICE = ("snssai_sst", "snssai_sd", "dnn")
SERIES = (*SLICE, "event")
REQUIRED_TAGS = ("snssai_sst", "dnn")

# Identifies the processor when several share a query plan. It is a key column, but not a tag.
PROCESSOR = "processor"

# Per-metric statistics, as struct fields in a window's metrics map and as flat columns.
STAT_MEMBERS = ("mean", "min", "max", "std", "count")
STAT_COLUMNS = tuple(f"metric_{member}" for member in STAT_MEMBERS)
STATS_TYPE = (
    "struct<mean: double, min: double, max: double, std: double, count: bigint>"
)

# Window metadata columns, excluding tags and metrics.
WINDOW_HEADER = (
    "window_start",
    "window_end",
    "window_duration_seconds",
    "sample_count",
)

SERIES_FIELDS = ", ".join(f"{tag} string" for tag in SERIES)
HEADER_FIELDS = ", ".join(f"{name} bigint" for name in WINDOW_HEADER)

MESSAGES = (
    "message_id bigint, topic_partition int, arrived_at timestamp, payload binary"
)
REJECTS = f"{MESSAGES}, element_index int, reason string"
RECORDS = (
    f"{SERIES_FIELDS}, ts bigint, metrics map<string, double>, arrived_at timestamp"
)
LANDED_RECORDS = f"message_id bigint, topic_partition int, element_index int, {RECORDS}"
MEASUREMENTS = f"record_id bigint, {RECORDS}, device_id bigint"
WINDOWS = f"{SERIES_FIELDS}, {HEADER_FIELDS}, metrics map<string, {STATS_TYPE}>"
WINDOW_ARCHIVE = f"publish_id bigint, {WINDOWS}, published_at timestamp"
WINDOW_LABELS = f"label_id bigint, {SERIES_FIELDS}, window_end bigint, degraded boolean"
POLICY_RULES = (
    "rule_id bigint, role_name string, effect string, field_name string, "
    "match_sst string, match_sd string, match_dnn string, match_event string"
)
PROCESSOR_SETTINGS = (
    "processor_id bigint, window_duration bigint, slide_interval bigint, allowed_lateness bigint, "
    "empty_window_strategy string, group_ttl_seconds bigint, start_time bigint"
)
WATERMARK_TICKS = "tick_id bigint, processor_id bigint, tick_ts bigint"
