"""Tests that longer replays increase micro-batch count, not size, without changing the results."""

import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds

from slicemeter.queries import service, service_sql, streams, streams_sql
from slicemeter.sources.tables import StoredTable
from slicemeter.streaming.runner import StreamRunner
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def batches_of(spark, odd_dir, work_root, monkeypatch):
    def verify_and_count_batches(job, reference_sql, megabytes_per_core):
        monkeypatch.setattr(
            StoredTable, "_bytes_per_core", lambda _: megabytes_per_core << 20
        )
        assert_same_rows(job(spark, odd_dir).toArrow(), run_sql(odd_dir, reference_sql))
        return len(list(work_root.glob("**/commits/[0-9]*")))

    return verify_and_count_batches


def test_fill_service_splits_large_topic_into_micro_batches(batches_of):
    assert (
        batches_of(service.live_fill_service, service_sql.LIVE_FILLED_WINDOWS, 12) >= 3
    )


def test_custom_fill_service_splits_large_topic_into_micro_batches(batches_of):
    reference_sql = service_sql.LIVE_WINDOWS_WITH_USAGE_ZEROS
    assert batches_of(service.live_custom_strategy, reference_sql, 12) >= 3


def test_event_time_stream_splits_large_table_into_micro_batches(batches_of):
    assert (
        batches_of(
            streams.stream_event_time_windows, streams_sql.EVENT_TIME_WINDOWS, 24
        )
        >= 3
    )


def test_deduplicated_stream_splits_large_table_into_micro_batches(batches_of):
    reference_sql = streams_sql.DEDUPLICATED_WINDOWS
    assert batches_of(streams.stream_deduplicated_windows, reference_sql, 24) >= 3


def test_limits_rows_per_micro_batch_for_highly_compressible_data(
    spark, tmp_path, work_root
):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    batch_sizes = []
    arrived_at = timestamp_seconds(floor(col("id") / 1000)).alias("arrived_at")
    spark.range(450_000 * cores).select(arrived_at).write.parquet(path)
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    for stream_df in StoredTable(spark, path, "arrived_at timestamp").deliveries():
        query = runner.for_each_batch(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        query.awaitTermination()
    assert sum(batch_sizes) == 450_000 * cores
    assert max(batch_sizes) <= 200_000 * cores
