"""Tests for idempotent writes and failure recovery of stored outputs."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, current_timestamp, lit

from slicemeter import (
    ProcessorConfig,
    RulePolicy,
    WindowGrid,
    aggregate_windows,
    replay,
)
from slicemeter.plans import batch, processors
from slicemeter.plans.replay import read_replayed
from slicemeter.plans.window_table import WindowTable
from slicemeter.schemas import REJECTS, WINDOWS
from slicemeter.session import staged, work_folder
from slicemeter.sources import folders
from slicemeter.sources.store import (
    PartitionedTable,
    append_delivery,
    load_table,
    read_deliveries,
    save_table,
)
from tests.builders import (
    collect_dicts,
    document,
    make_df,
    make_message,
    record,
    make_rule,
    make_stats,
    collect_tuples,
    make_payload,
    write_table,
)

SECONDS_PER_DAY = 86400


def build_windows(spark, *rows):
    return aggregate_windows(make_df(spark, "measurements", rows), WindowGrid(60))


def test_work_folder_is_unique_and_under_session_checkpoint_dir(spark):
    work_dir = work_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert work_dir.startswith(checkpoint_dir) and work_dir != work_folder(
        spark, "test"
    )


def test_staged_data_is_computed_once_and_cleaned_up(spark):
    with staged(spark.range(50).withColumn("at", current_timestamp())) as staged_df:
        first_read = collect_tuples(staged_df, "id", "at")
        files = staged_df.inputFiles()
        spark.catalog.clearCache()
        assert (
            len(first_read) == 50
            and collect_tuples(staged_df, "id", "at") == first_read
        )
    assert files and not any(folders.exists(spark, path) for path in files)


def test_work_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(session, "test")


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    save_table(spark.range(2), path)
    with pytest.raises(SparkRuntimeException):
        save_table(spark.range(50).filter(assert_true(col("id") < 49).isNull()), path)
    assert load_table(spark, path, "id bigint").count() == 2
    assert (
        save_table(spark.range(3), path).count()
        == load_table(spark, path, "id bigint").count()
        == 3
    )


def test_append_delivery_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "log")
    assert read_deliveries(spark, path, "id bigint").isEmpty()
    for delivery_id in ("a/1", "a/1", "007"):
        append_delivery(spark.range(1), path, delivery_id)
    assert collect_tuples(read_deliveries(spark, path, "id bigint"), "delivery") == [
        ("007",),
        ("a/1",),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = WindowTable(spark, str(tmp_path))
    table.replace(
        build_windows(
            spark,
            record(5, {"x": 1.0}),
            record(SECONDS_PER_DAY + 5, {"x": 1.0, "y": 5.0}),
        ),
        "old",
    )
    for _ in range(2):
        table.add(
            build_windows(
                spark,
                record(SECONDS_PER_DAY + 6, {"x": 3.0}),
                record(SECONDS_PER_DAY + 65),
            ),
            "late",
        )

    unchanged, merged, inserted = collect_dicts(table.read(), "window_end")
    assert (
        unchanged["changed_by"],
        merged["was_inserted"],
        inserted["was_inserted"],
    ) == ("old", False, True)
    assert merged["sample_count"] == 2
    assert merged["metrics"] == {
        "x": make_stats(2, 1, 3, 2**0.5, 2),
        "y": make_stats(5, 5, 5, 0, 1),
    }
    assert [path.name for path in tmp_path.glob("v*-late/part=*")] == [
        f"part={SECONDS_PER_DAY}"
    ]


def test_merge_interrupted_before_commit_can_be_retried(spark, tmp_path, monkeypatch):
    table = WindowTable(spark, str(tmp_path))
    windows_df = build_windows(spark, record(5), record(SECONDS_PER_DAY))
    table.add(windows_df, "first")

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("slicemeter.sources.folders.rename", interrupt_commit)
        table.add(windows_df, "second")
    assert collect_tuples(table.read(), "sample_count") == [(1,), (1,)]
    table.add(windows_df, "second")
    assert collect_tuples(table.read(), "sample_count") == [(2,), (2,)]


def test_newer_versions_take_precedence_over_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("slicemeter.sources.store._VERSIONS_PER_MANIFEST", 3)
    for i, id_range in enumerate([(0, 3), (1, 3), (2, 3), (1, 2), (1, 2)]):
        table = PartitionedTable(spark, str(tmp_path), "id bigint, number int")
        df = spark.range(*id_range).withColumn("number", lit(i))
        table.replace_partitions(df, col("id"), f"run/{i}")
    table = PartitionedTable(spark, str(tmp_path), "id bigint, number int")
    assert collect_tuples(table.read(spark), "id", "number") == [(0, 0), (1, 4), (2, 2)]
    assert table.deliveries == [f"run/{i}" for i in range(5)]
    assert len(list(tmp_path.glob("v*/_manifest.json"))) == 1


def test_backfill_overwrites_entire_windows_idempotently(spark, tmp_path):
    table = WindowTable(spark, str(tmp_path))
    table.replace(
        build_windows(spark, record(5, {"x": 1.0}), record(65, {"x": 1.0})), "live"
    )
    for delivery_id in ("monday", "tuesday"):
        table.replace(build_windows(spark, record(65, {"y": 2.0})), delivery_id)
    actual = [
        (row["sample_count"], *row["metrics"])
        for row in collect_dicts(table.read(), "window_end")
    ]
    assert actual == [(1, "x"), (1, "y")]


@pytest.mark.parametrize("valid", [0, 1])
def test_storing_windows_counts_dropped_records_and_is_idempotent(
    spark, tmp_path, valid
):
    path = write_table(
        tmp_path,
        "measurements",
        [record(-1), record(5, dnn=None), *[record(5)] * valid],
    )
    for _ in range(2):
        result = batch.store_record_windows(
            spark.read.parquet(path), WindowGrid(60), f"{tmp_path}/out"
        )
    assert result.dropped_records == 2
    assert load_table(spark, f"{tmp_path}/out", WINDOWS).count() == valid


def test_replay_is_idempotent_for_windows_rejects_and_blocked_outputs(spark, tmp_path):
    policy = RulePolicy(
        write_table(tmp_path, "policy_rules", [make_rule(1, "deny", dnn="lab")])
    )
    messages_df = make_df(
        spark,
        "ingest_messages",
        [
            make_message(
                [make_payload(105), make_payload(105, dnn="lab"), 7, make_payload(125)],
                134,
            )
        ],
    )
    config = ProcessorConfig(10, lateness=5, start_time=100, policy=policy)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        replay(messages_df, config, output_dir)
    assert collect_tuples(read_replayed(spark, output_dir), "dnn", "window_end") == [
        ("broadband", 110)
    ]
    assert collect_tuples(
        load_table(spark, f"{output_dir}/rejects", REJECTS), "reason"
    ) == [("not_an_object",)]
    assert collect_tuples(
        load_table(spark, f"{output_dir}/blocked", "rule_id bigint"), "rule_id"
    ) == [(1,)]


def test_rejects_are_counted_per_reason(spark, tmp_path):
    batch.quarantine_rejects(
        make_df(spark, "ingest_messages", [make_message([1, 2, {}])]), str(tmp_path)
    )
    counts_df = load_table(spark, f"{tmp_path}/counts", "reason string, count bigint")
    assert collect_tuples(counts_df, "reason", "count") == [
        ("missing_required_tag", 1),
        ("not_an_object", 2),
    ]


def test_only_valid_processors_write_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(processors, "PROCESSORS_PER_PASS", 1)
    settings = [
        {"processor_id": 1, "slide_interval": 0},
        {"processor_id": 2},
        {"processor_id": 3, "slide_interval": 30},
    ]
    records_df = make_df(
        spark, "measurements", [record(5, {"x": 1.0}), record(None, arrived=500)]
    )
    report_df = processors.run_processors(
        records_df, make_df(spark, "processor_settings", settings), str(tmp_path)
    )
    assert collect_tuples(report_df, "processor_id", "status", "data_windows") == [
        (1, "bad_slide", None),
        (2, "ok", 1),
        (3, "ok", 2),
    ]
    assert sorted(path.name[-1] for path in tmp_path.glob("v*/processor_id=*")) == [
        "2",
        "3",
    ]


def test_audit_quarantines_corrupt_documents_and_deduplicates_the_rest(spark, tmp_path):
    rows = [
        *[document(1, 60, 1, None, dnn=None)] * 2,
        document(2, 60, 1, {"x": make_stats(1, 1, 1, 0, 2)}),
    ]
    audited_df = batch.audit_archive(
        make_df(spark, "window_archive", rows), str(tmp_path)
    )
    assert collect_tuples(audited_df, "publish_id", "state", "problems") == [
        (1, "sound", ["repeated", "missing_tag"]),
        (2, "quarantined", ["bad_count"]),
    ]


def test_masked_values_do_not_leak_into_role_output_files(spark, tmp_path):
    archive_df = make_df(
        spark,
        "window_archive",
        [document(1, 60, 1, {"x": make_stats(77.5, 77.5, 77.5, 0, 1)})],
    )
    rules = [
        make_rule(1, "hash", "dnn", "Guest"),
        make_rule(2, "redact", "x", "Guest"),
        make_rule(3, "drop", None, "Staff"),
    ]
    batch.republish_by_role(
        archive_df, make_df(spark, "policy_rules", rules), str(tmp_path)
    )
    guest_output, staff_output = (
        "".join(map(Path.read_text, tmp_path.glob(f"v*/role_name={role}/*.txt")))
        for role in ("Guest", "Staff")
    )
    assert all(
        value in staff_output and value not in guest_output
        for value in ("broadband", "77.5")
    )
    assert "[REDACTED]" in guest_output


def test_directory_listing_returns_non_hidden_names_verbatim(spark, tmp_path):
    assert folders.children(spark, str(tmp_path)) == []
    assert folders.children(spark, str(tmp_path / "absent")) == []
    visible_names = ["a, b", "part=%2F", "two\nlines"]
    for name in (*visible_names, "_hidden", ".hidden"):
        (tmp_path / name).mkdir()
    assert folders.children(spark, str(tmp_path)) == visible_names
