"""Builders for small test inputs. All test telemetry is synthetic."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slicemeter.schemas import SERIES

TAGS = {
    "snssai_sst": "1",
    "snssai_sd": "00a1f0",
    "dnn": "broadband",
    "event": "LINK_QUALITY",
}

_INT = pa.int64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_SERIES_FIELDS = dict.fromkeys(SERIES, _TEXT)
_STATS_TYPE = pa.struct(
    dict.fromkeys(("mean", "min", "max", "std"), pa.float64()) | {"count": _INT}
)
_HEADER_COLUMNS = (
    "window_start",
    "window_end",
    "window_duration_seconds",
    "sample_count",
)
_RULE_STRING_COLUMNS = (
    "role_name",
    "effect",
    "field_name",
    "match_sst",
    "match_sd",
    "match_dnn",
    "match_event",
)
_CONFIG_COLUMNS = (
    "window_duration",
    "slide_interval",
    "allowed_lateness",
    "group_ttl_seconds",
    "start_time",
)

SCHEMAS = {
    "measurements": {
        "record_id": _INT,
        **_SERIES_FIELDS,
        "ts": _INT,
        "metrics": pa.map_(_TEXT, pa.float64()),
        "device_id": _INT,
        "arrived_at": _INSTANT,
    },
    "ingest_messages": {
        "message_id": _INT,
        "topic_partition": pa.int32(),
        "arrived_at": _INSTANT,
        "payload": pa.binary(),
    },
    "window_archive": {
        "publish_id": _INT,
        **_SERIES_FIELDS,
        **dict.fromkeys(_HEADER_COLUMNS, _INT),
        "metrics": pa.map_(_TEXT, _STATS_TYPE),
        "published_at": _INSTANT,
    },
    "window_labels": {
        "label_id": _INT,
        **_SERIES_FIELDS,
        "window_end": _INT,
        "degraded": pa.bool_(),
    },
    "policy_rules": {"rule_id": _INT, **dict.fromkeys(_RULE_STRING_COLUMNS, _TEXT)},
    "processor_settings": {
        "processor_id": _INT,
        **dict.fromkeys(_CONFIG_COLUMNS, _INT),
        "empty_window_strategy": _TEXT,
    },
    "watermark_ticks": {"tick_id": _INT, "processor_id": _INT, "tick_ts": _INT},
    "events": {
        "event_id": _INT,
        "ts": pa.timestamp("us"),
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
}


def to_micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def record(
    ts: int | None, metrics: dict | None = None, arrived: float | None = None, **columns
) -> dict:
    """Build a measurement row. Arrival time defaults to the event time."""
    arrived_at = to_micros(ts if arrived is None else arrived)
    return {
        "record_id": 0,
        **TAGS,
        "ts": ts,
        "metrics": metrics,
        "arrived_at": arrived_at,
        **columns,
    }


def make_payload(timestamp: object, metrics: object = None, **tags: object) -> dict:
    """Build a record payload in the format that producers send."""
    tags = TAGS | tags
    return {
        "event": tags.pop("event"),
        "tags": tags,
        "timestamp": timestamp,
        "metrics": metrics,
    }


def make_message(payload: object, arrived: float = 0, message_id: int = 0) -> dict:
    """Build an ingest message, JSON-encoding the payload unless it is bytes or None."""
    if not isinstance(payload, bytes | None):
        payload = json.dumps(payload).encode()
    return {
        "message_id": message_id,
        "topic_partition": message_id % 3,
        "arrived_at": to_micros(arrived),
        "payload": payload,
    }


def make_stats(
    mean: float | None,
    minimum: float | None,
    maximum: float | None,
    std: float | None,
    count: int | None,
) -> dict:
    return {"mean": mean, "min": minimum, "max": maximum, "std": std, "count": count}


def document(
    publish_id: int,
    end: int,
    samples: int,
    metrics: dict | None,
    size: int = 60,
    **columns,
) -> dict:
    """Build a ``window_archive`` row."""
    header = dict(
        zip(_HEADER_COLUMNS, (max(0, end - size), end, size, samples), strict=True)
    )
    return {
        "publish_id": publish_id,
        **TAGS,
        **header,
        "metrics": metrics,
        "published_at": 0,
        **columns,
    }


def make_rule(
    rule_id: int,
    effect: str,
    field: str | None = None,
    role: str = "Processor",
    **tags: str,
) -> dict:
    """Build a policy rule; ``tags`` are its match conditions, such as ``dnn="voice"``."""
    conditions = {f"match_{name}": value for name, value in tags.items()}
    return {
        "rule_id": rule_id,
        "role_name": role,
        "effect": effect,
        "field_name": field,
        **conditions,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(data_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows as a Parquet table in ``data_dir`` and return its path."""
    path = data_dir / f"{table_name}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect all rows as nested dicts, sorted by the given columns."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


class FileStreamSource:
    """A streaming source for one table, backed by a directory that tests add Parquet files to."""

    def __init__(self, spark: SparkSession, base_dir: Path, table_name: str) -> None:
        self._folder = base_dir / "inbox"
        self._name = table_name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(
            make_df(spark, table_name, []).schema
        ).parquet(str(self._folder))

    def add(self, *rows: dict) -> DataFrame:
        """Write rows to a new input file and return the streaming DataFrame."""
        staging_path = self._folder / "_incoming"
        pq.write_table(make_arrow_table(self._name, rows), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )
        return self.stream
