"""Tests that larger tables increase scan partition count, not size, without changing results."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slicemeter.queries import windows, windows_sql
from slicemeter.session import defaults, session_with
from slicemeter.sources.tables import StoredTable
from tests.comparison import assert_same_rows, run_sql

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def file_count(spark):
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def large_table(spark, tmp_path, file_count):
    # Use synthetic random bytes so that each file stays at 9 MB after compression.
    source_file = tmp_path / "0.parquet"
    pq.write_table(
        pa.table({"noise": [random.Random(0).randbytes(9 << 20)]}), source_file
    )
    for index in range(1, file_count):
        (tmp_path / f"{index}.parquet").hardlink_to(source_file)
    return StoredTable(spark, str(tmp_path), "noise binary")


def test_large_table_uses_small_scan_partitions_without_changing_session(
    spark, large_table, file_count
):
    df = large_table.read()
    assert (df.rdd.getNumPartitions(), df.count()) == (file_count, file_count)
    assert (
        df.sparkSession is spark
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    )


def test_respects_session_max_partition_bytes(spark, large_table, file_count):
    with defaults(spark, {MAX_PARTITION_BYTES_KEY: "128m"}):
        assert large_table.read().rdd.getNumPartitions() == file_count // 3


def test_new_session_inherits_runtime_config(spark):
    with defaults(spark, {"fs.example.endpoint": "near"}):
        assert session_with(spark, {}).conf.get("fs.example.endpoint") == "near"


def test_small_scan_partitions_preserve_multi_resolution_results(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(StoredTable, "_bytes_per_core", lambda _: 1 << 30)
    result = windows.multi_resolution_windows(spark, odd_dir).toArrow()
    assert_same_rows(result, run_sql(odd_dir, windows_sql.THREE_RESOLUTIONS))


def test_small_scan_partitions_preserve_filter_pushdown_and_column_pruning(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(StoredTable, "_bytes_per_core", lambda _: 1 << 30)
    windows.sliding_metric_stats(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(dnn)" in plan and "arrived_at" not in plan and "Union" not in plan
