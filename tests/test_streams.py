"""Tests for streaming jobs other than the window service, restarted between input batches."""

import pytest
from pyspark.sql.functions import col, struct, to_json

from slicemeter import CallbackSink, WindowGrid
from slicemeter.schemas import LANDED_RECORDS, REJECTS, WINDOWS
from slicemeter.sources import folders
from slicemeter.sources.store import read_deliveries
from slicemeter.streaming import windows
from slicemeter.streaming.alerts import (
    AlertRules,
    read_alerts,
    read_notices,
    monitor_thresholds,
)
from slicemeter.streaming.callbacks import Ledger, deliver_windows
from slicemeter.streaming.clock import get_watermarked_valid_records
from slicemeter.streaming.expiries import build_series_expiry_notices
from slicemeter.streaming.ingest import ingest_messages
from slicemeter.streaming.live_table import LiveTable, live_window_table, upsert_windows
from slicemeter.streaming.runner import StreamRunner
from tests.builders import (
    FileStreamSource,
    collect_dicts,
    make_message,
    record,
    make_stats,
    collect_tuples,
    make_payload,
)

GRID = WindowGrid(10)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "measurements")


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "checkpoint"))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "output")


def count_state_rows(spark, runner):
    return spark.read.format("statestore").load(runner.checkpoint).count()


def test_future_timestamp_closes_no_windows_and_closed_window_state_is_evicted(
    spark, inbox, runner, path
):
    def run(*rows):
        flat_df = windows.aggregate_with_event_time_watermark(
            inbox.add(*rows), GRID, lateness=5
        )
        windows.write_windows(flat_df, GRID.size, path, runner).awaitTermination()
        return collect_tuples(
            read_deliveries(spark, path, WINDOWS), "window_end", "sample_count"
        )

    assert run(record(3), record(9000, arrived=4), record(14)) == []
    assert run(record(4, arrived=14.5), record(15)) == [(10, 2)]
    assert count_state_rows(spark, runner) == 1


def test_deduplication_keeps_earliest_arrival_and_evicts_state_on_window_close(
    spark, inbox, runner, path
):
    def run(*rows):
        records_df = get_watermarked_valid_records(inbox.add(*rows))
        windows.write_deduplicated_windows(
            records_df, GRID, 5, path, runner
        ).awaitTermination()

    run(record(1, {"x": 9.0}, 3, record_id=1), record(1, {"x": 1.0}, 2, record_id=1))
    run(
        record(2, {"x": 9.0}, 4, record_id=1),
        record(1, {"x": 1.0}, 4, record_id=2),
        record(-1, arrived=15),
    )
    (window,) = collect_dicts(read_deliveries(spark, path, WINDOWS))
    assert window["metrics"] == {"x": make_stats(1, 1, 1, 0, 2)}
    assert count_state_rows(spark, runner) == 0


def test_open_windows_are_upserted_after_each_batch(spark, inbox, runner, path):
    def run(*rows):
        upsert_windows(inbox.add(*rows), GRID, 5, path, runner).awaitTermination()
        stored_rows = collect_dicts(live_window_table(path).read(spark), "window_end")
        return [
            (w["sample_count"], {k: v["count"] for k, v in w["metrics"].items()})
            for w in stored_rows
        ]

    assert run(record(1, {"x": 1.0})) == [(1, {"x": 1})]
    first_window = (3, {"x": 1, "y": 1})
    assert run(record(2, {"y": 1.0}), record(3), record(31)) == [first_window, (1, {})]
    assert run(record(32), record(4, arrived=33)) == [first_window, (2, {})]


def upsert(spark, table, delivery_id, *rows):
    schema = f"{table.schema}, deadline bigint, clock bigint"
    table.upsert(spark.createDataFrame(rows, schema), delivery_id)


def test_live_table_ignores_replayed_batches_and_does_not_rewrite_final_rows(
    spark, tmp_path
):
    table = LiveTable(str(tmp_path), "key int, total int", ["key"])
    upsert(spark, table, "a", (1, 5, 10, 9), (2, 1, 20, 12))
    upsert(spark, table, "b", (2, 2, 20, 13))
    upsert(spark, table, "c", (2, 3, 20, 14))
    for replayed_id in "cb":
        upsert(spark, table, replayed_id, (2, 99, 20, 14))
    assert collect_tuples(table.read(spark), "key", "total") == [(1, 5), (2, 3)]
    assert [partition.name for partition in tmp_path.glob("v*-c/part=*")] == [
        "part=open"
    ]


def test_live_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    table = LiveTable(str(tmp_path), "key int, total int", ["key"])
    upsert(spark, table, "old-7", (1, 5, 10, 9))
    with pytest.raises(ValueError, match="another checkpoint"):
        upsert(spark, table, "new-0", (1, 1, 10, 9))


def test_live_table_deletes_only_its_own_superseded_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("slicemeter.streaming.live_table._COPIES_KEPT", 1)
    previous_run_table, table = (
        LiveTable(str(tmp_path), "key int, total int", ["key"]) for _ in range(2)
    )
    upsert(spark, previous_run_table, "a", (1, 5, 10, 9), (2, 1, 20, 12))
    for total, delivery_id in enumerate("bcd"):
        upsert(spark, table, delivery_id, (2, total, 20, 13))
    assert collect_tuples(table.read(spark), "key", "total") == [(1, 5), (2, 2)]
    remaining_partitions = sorted(
        (part.parent.name[-1], part.name) for part in tmp_path.glob("v*/part=*")
    )
    assert remaining_partitions == [
        ("a", "part=open"),
        ("b", "part=final-b"),
        ("d", "part=open"),
    ]


def test_far_future_rows_do_not_increase_io_of_later_batches(
    spark, tmp_path, monkeypatch
):
    table = LiveTable(str(tmp_path), "key bigint, total int", ["key"])
    list_calls = []
    list_children = folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: list_calls.append(args) or list_children(*args),
    )
    io_costs = []
    for batch_id in range(7):
        list_calls.clear()
        now = 2**30 + 3600 * batch_id
        upsert(
            spark,
            table,
            str(batch_id),
            (now, 1, now + 9, now),
            (now * 1000, 1, now * 1000, now),
        )
        (version_dir,) = tmp_path.glob(f"v*-{batch_id}")
        io_costs.append((len(list_calls), spark.read.parquet(str(version_dir)).count()))
    assert len(set(io_costs[2:])) == 1

    deadline = 2**30 * 1000
    upsert(spark, table, "7", (deadline, 2, deadline, deadline - 5))
    totals = dict(collect_tuples(table.read(spark), "key", "total"))
    assert table.read(spark).count() == 14 and totals[deadline] == 2


def test_final_rows_are_compacted_to_limit_directory_listings(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return LiveTable(str(tmp_path), "key int, total int", ["key"])

    monkeypatch.setattr("slicemeter.streaming.live_table._MERGED_AT_ONCE", 3)
    monkeypatch.setattr("slicemeter.streaming.live_table._COPIES_KEPT", 1)
    previous_run_table = open_table()
    table = open_table()
    for batch_id in range(14):
        row = (batch_id, 1, 60 * batch_id + 9, 60 * batch_id)
        upsert(
            spark, previous_run_table if batch_id < 3 else table, f"{batch_id:02d}", row
        )

    list_calls, list_children = [], folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: list_calls.append(args) or list_children(*args),
    )
    stored_df = open_table().read(spark)
    assert collect_tuples(stored_df, "key") == [(batch_id,) for batch_id in range(14)]
    assert len(list_calls) == 2
    scanned_partitions = {
        name.split("part=")[1].split("/")[0] for name in stored_df.inputFiles()
    }
    assert scanned_partitions == {
        "settled-12",
        "final-11",
        "final-12",
        "final-13",
        "open",
    }
    remaining_versions = sorted(
        version_dir.name[-2:] for version_dir in tmp_path.glob("v*")
    )
    assert remaining_versions == ["02", "11", "12", "13"]


def test_alert_is_raised_immediately_and_closes_on_recovery_or_timeout(
    spark, inbox, runner, path
):
    def run(*rows):
        records_df = get_watermarked_valid_records(inbox.add(*rows))
        rules = AlertRules({"x": 1}, min_windows=2)
        monitor_thresholds(records_df, GRID, 5, rules, path, runner).awaitTermination()
        return collect_tuples(
            read_alerts(spark, path), "dnn", "last_end", "peak_mean", "status"
        )

    def make_series(dnn, *values):
        return [
            record(10 * i, {"x": float(x)}, arrived=0, dnn=dnn)
            for i, x in enumerate(values)
        ]

    early_rows = [
        *make_series("a", 2, 9, 3, 1),
        *make_series("b", 2, 2, 4),
        *make_series("c", 5, 1.0000001, 5),
    ]
    assert run(*early_rows, record(-1, arrived=25)) == [
        ("a", 20, 9, "open"),
        ("b", 20, 2, "open"),
    ]
    assert run(record(-1, arrived=44.9)) == [("a", 30, 9, "open"), ("b", 30, 4, "open")]
    assert run(record(-1, arrived=45)) == [
        ("a", 30, 9, "recovered"),
        ("b", 30, 4, "silent"),
    ]
    notices = collect_tuples(read_notices(spark, path), "dnn", "status")
    assert notices == [
        ("a", "raised"),
        ("a", "recovered"),
        ("b", "raised"),
        ("b", "silent"),
    ]


def test_series_expires_even_if_record_arrives_exactly_at_expiry_tick(
    spark, inbox, runner, path
):
    def run(*rows):
        notices_df = build_series_expiry_notices(
            get_watermarked_valid_records(inbox.add(*rows)), GRID, ttl=20
        )
        runner.append_to(notices_df, path).awaitTermination()
        return collect_tuples(
            spark.read.parquet(path), "expiry_tick", "last_arrival", "record_count"
        )

    assert run(record(0, arrived=10.9), record(0, arrived=29.999)) == []
    assert run(record(0, arrived=50)) == [(50, 29, 2)]
    assert run(record(0, arrived=58), record(-1, arrived=59)) == [(50, 29, 2)]
    assert run(record(0, arrived=59), record(-1, arrived=80)) == [
        (50, 29, 2),
        (80, 59, 3),
    ]
    assert count_state_rows(spark, runner) == 0


def test_ingestion_reads_only_new_messages(spark, tmp_path, runner):
    source = FileStreamSource(spark, tmp_path, "ingest_messages")
    records_path = f"{tmp_path}/records"
    quarantine_path = f"{tmp_path}/quarantine"
    for payload in ([make_payload(1, {"x": 2}), 7], make_payload(2), None):
        stream_df = source.add(make_message(payload)) if payload else source.stream
        ingest_messages(
            stream_df, records_path, quarantine_path, runner
        ).awaitTermination()
    ingested_rows = collect_dicts(
        read_deliveries(spark, records_path, LANDED_RECORDS), "ts"
    )
    assert [row["metrics"] for row in ingested_rows] == [{"x": 2}, None]
    (reject,) = collect_dicts(read_deliveries(spark, quarantine_path, REJECTS))
    assert reject["reason"] == "not_an_object" and reject["payload"].endswith(b", 7]")


def test_retried_delivery_does_not_duplicate_ledger_entries(spark, path):
    sink = CallbackSink(
        lambda window: window if window["n"] else None, Ledger(path, "n int")
    )
    documents_df = spark.range(3).select(
        to_json(struct(col("id").alias("n"))).alias("value")
    )
    for _ in range(2):
        sink.publish(documents_df, "batch")
    assert collect_tuples(read_deliveries(spark, path, "n int"), "n") == [(1,), (2,)]


def test_callback_receives_full_window_and_defaults_to_print(
    spark, inbox, runner, tmp_path
):
    assert CallbackSink().callback is print
    output_file = tmp_path / "note.txt"
    sink = CallbackSink(
        lambda window: output_file.write_text(
            " ".join([*window, *window["metrics"]["x"]])
        )
    )
    records_df = get_watermarked_valid_records(
        inbox.add(record(1, {"x": 1.0}), record(15))
    )
    deliver_windows(records_df, GRID, 5, runner, sink).awaitTermination()
    assert output_file.read_text() == (
        "tags window_start window_end window_duration_seconds sample_count metrics "
        "mean min max std count"
    )
