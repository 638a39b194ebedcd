"""Streaming jobs that ingest raw messages and monitor ingestion health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from slicemeter.functions.grid import WindowGrid, saturating_add
from slicemeter.functions.times import arrival_second
from slicemeter.operators.decode import (
    ACCEPTED,
    MALFORMED_JSON,
    REJECT_REASONS,
    select_accepted,
    classify_elements,
    payload_bytes,
    select_rejected,
    explode_elements,
)
from slicemeter.sources.store import append_delivery
from slicemeter.streaming.clock import with_arrival_watermark, with_event_time_column
from slicemeter.streaming.live_table import LiveTable
from slicemeter.streaming.runner import StreamRunner

_MINUTE_GRID = WindowGrid(60)
_HEALTH_SCHEMA = (
    "topic_partition int, minute_start bigint, message_count bigint, payload_bytes bigint, "
    "malformed_messages bigint, rejected_elements bigint, accepted_records bigint, "
    "late_records bigint"
)


def ingest_messages(
    messages: DataFrame, records_path: str, quarantine_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append typed records to the records table and quarantine rejects, parsing each message once."""

    def write_batch(elements: DataFrame, delivery_id: str) -> None:
        append_delivery(select_accepted(elements), records_path, delivery_id)
        append_delivery(select_rejected(elements), quarantine_path, delivery_id)

    return runner.for_each_batch(classify_elements(messages), write_batch)


def health_table(path: str) -> LiveTable:
    """Return the table that ``monitor_ingest_health`` maintains at ``path``."""
    return LiveTable(path, _HEALTH_SCHEMA, ("topic_partition", "minute_start"))


def monitor_ingest_health(
    messages: DataFrame,
    grid: WindowGrid,
    lateness: int,
    path: str,
    runner: StreamRunner,
    disorder: int = 0,
) -> StreamingQuery:
    """Maintain volume, reject and late-record counts per topic partition and arrival minute.

    A record is late if it arrived after its first window on ``grid`` had closed.
    """
    outcome = col("outcome")
    is_first_element = col("element_index") == 0
    is_late = arrival_second() >= saturating_add(grid.end_after(col("ts")), lateness)
    is_rejected = outcome.isin(*REJECT_REASONS) & (outcome != MALFORMED_JSON)
    messages_with_minute = with_arrival_watermark(messages, disorder).withColumns(
        {
            "minute_start": _MINUTE_GRID.floor(arrival_second()),
            "length": payload_bytes(),
        }
    )
    minute_end = col("minute_start") + _MINUTE_GRID.size
    counts = (
        explode_elements(
            with_event_time_column(messages_with_minute, "closes_at", minute_end),
            with_metrics=False,
        )
        .groupBy("topic_partition", "minute_start", "closes_at")
        .agg(
            count_if(is_first_element).alias("message_count"),
            F.sum(when(is_first_element, col("length"))).alias("payload_bytes"),
            count_if(outcome == MALFORMED_JSON).alias("malformed_messages"),
            count_if(is_rejected).alias("rejected_elements"),
            count_if(outcome == ACCEPTED).alias("accepted_records"),
            count_if((outcome == ACCEPTED) & is_late).alias("late_records"),
            F.max(arrival_second() - disorder).alias("clock"),
        )
        .withColumn("deadline", minute_end)
    )
    return runner.for_each_batch(counts, health_table(path).upsert, mode="update")
