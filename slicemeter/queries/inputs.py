"""Input table readers and configuration shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from slicemeter import schemas
from slicemeter.config import ProcessorConfig
from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.records import valid_records
from slicemeter.sources.tables import StoredTable

MINUTES = WindowGrid(60)
FIVE_MINUTES = WindowGrid(300)
HOURS = WindowGrid(3600)
DAYS = WindowGrid(86400)

# Configurations of the two deployed processors.
MINUTE_PROCESSOR = ProcessorConfig(size=60, lateness=20)
FIVE_MINUTE_PROCESSOR = ProcessorConfig(size=300, lateness=30)

# Default inactivity timeout, in seconds, after which a series expires.
TTL = 300

# Series for this event emit no records when there is no usage, so missing data means zero.
USAGE_EVENT = "SESSION_USAGE"

# The default period in epoch seconds: 2025-03-09 22:00 to 2025-03-10 02:00 UTC.
PERIOD_START = 1741557600
MIDNIGHT = 1741564800
PERIOD_END = 1741572000

_SCHEMAS = {
    "ingest_messages": schemas.MESSAGES,
    "measurements": schemas.MEASUREMENTS,
    "policy_rules": schemas.POLICY_RULES,
    "processor_settings": schemas.PROCESSOR_SETTINGS,
    "watermark_ticks": schemas.WATERMARK_TICKS,
    "window_archive": schemas.WINDOW_ARCHIVE,
    "window_labels": schemas.WINDOW_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def stored_table(
    spark: SparkSession, data_dir: str, name: str, *, costly_rows: bool = False
) -> StoredTable:
    """Return a table handle with its declared schema, for batch or streaming reads."""
    costly_rows = costly_rows or name == "ingest_messages"
    return StoredTable(spark, table_path(data_dir, name), _SCHEMAS[name], costly_rows)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    return stored_table(spark, data_dir, name).read()


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the measurements table."""
    return valid_records(read_table(spark, data_dir, "measurements"))
