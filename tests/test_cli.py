"""Tests for the command-line interface."""

from unittest.mock import MagicMock

import pytest

from slicemeter import DocumentFolder, FolderTopic, KafkaTopic
from slicemeter.cli import main
from slicemeter.plans.replay import read_replayed
from slicemeter.queries import catalog
from slicemeter.schemas import WINDOWS
from slicemeter.sources.store import load_table
from tests.builders import (
    make_df,
    make_message,
    record,
    make_rule,
    collect_tuples,
    make_payload,
    write_table,
)


@pytest.mark.parametrize(
    "command",
    [
        "serve --input in --state state --slide 61",
        "serve --input in --state state --strategy guess",
        "replay --messages in --output out --start-time 0",
        "replay --messages in --output out --start-time noon",
        "job analysis.nothing --data in",
        "job analysis.read_records --data in",
        "job silence.series_lifetimes --data in --set ttl",
        "job silence.series_lifetimes --data in --set ttl=soon",
        "job silence.series_lifetimes --data in --set size=60",
    ],
)
def test_rejects_invalid_settings_before_spark_starts(command, monkeypatch):
    monkeypatch.setattr("slicemeter.cli.build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_replay_with_fill_and_policy(spark, tmp_path):
    messages_path = write_table(
        tmp_path, "ingest_messages", [make_message(make_payload(105), 900)]
    )
    rules_path = write_table(
        tmp_path, "policy_rules", [make_rule(1, "redact", "dnn", "Guest")]
    )
    settings = "--size 10 --start-time 101 --strategy zero_fill --ttl 10 --role Guest"
    path_args = f"--messages {messages_path} --output {tmp_path}/out --policy-rules {rules_path}"
    main(f"replay {path_args} {settings}".split(), spark)
    published = collect_tuples(
        read_replayed(spark, f"{tmp_path}/out"), "window_end", "sample_count", "dnn"
    )
    assert published == [(111, 1, "[REDACTED]"), (121, 0, "[REDACTED]")]


def test_serve_with_start_time_publishes_backlog_once(spark, tmp_path):
    FolderTopic(f"{tmp_path}/in").produce(
        make_df(spark, "ingest_messages", [make_message(make_payload(105), 900)])
    )
    path_args = (
        f"--input {tmp_path}/in --output {tmp_path}/out --state {tmp_path}/state"
    )
    for _ in range(2):
        main(f"serve {path_args} --start-time 100 --drain".split(), spark)
    assert collect_tuples(
        DocumentFolder(f"{tmp_path}/out").read(spark), "window_end"
    ) == [(160,)]


def test_windows_and_job_commands_write_output(spark, tmp_path):
    records_path = write_table(tmp_path, "measurements", [record(5), record(400)])
    main(
        f"windows --records {records_path} --output {tmp_path}/windows --size 300".split(),
        spark,
    )
    assert collect_tuples(
        load_table(spark, f"{tmp_path}/windows", WINDOWS), "window_end"
    ) == [
        (300,),
        (600,),
    ]
    main(
        f"job silence.silent_gaps --data {tmp_path} --output {tmp_path}/gaps".split(),
        spark,
    )
    assert (
        load_table(spark, f"{tmp_path}/gaps", "empty_windows bigint")
        .first()
        .empty_windows
        == 5
    )


def test_set_option_overrides_job_time_range(spark, tmp_path):
    write_table(tmp_path, "measurements", [record(30), record(130), record(400)])
    path_args = f"--data {tmp_path} --output {tmp_path}/filled"
    main(
        f"job silence.zero_fill_windows {path_args} --set start=100 --set end=280".split(),
        spark,
    )
    filled_df = load_table(
        spark, f"{tmp_path}/filled", "window_end bigint, sample_count bigint"
    )
    assert collect_tuples(filled_df, *filled_df.columns) == [
        (160, 1),
        (220, 0),
        (280, 0),
    ]


def test_listed_job_settings_parse_to_defaults(capsys, monkeypatch):
    monkeypatch.setattr("slicemeter.cli.build_session", pytest.fail)
    main(["jobs"])
    listed_jobs = [line.split() for line in capsys.readouterr().out.splitlines()[::2]]
    jobs = catalog.all_jobs()
    assert [name for name, *_ in listed_jobs] == list(jobs)
    for name, *settings in listed_jobs:
        key_value_pairs = [setting.split("=") for setting in settings]
        assert catalog.parse_settings(
            jobs[name], key_value_pairs
        ) == catalog.default_settings(jobs[name])


def test_kafka_properties_apply_to_source_and_sink(monkeypatch):
    mock_service = MagicMock()
    monkeypatch.setattr("slicemeter.cli.WindowService", mock_service)
    monkeypatch.setattr(KafkaTopic, "subscribe", lambda topic, *_: topic)
    topic_args = "--input kafka://in.invalid:1/raw --output kafka://out.invalid:2/done"
    main(
        f"serve {topic_args} --state s --drain --kafka client.id=a=b".split(),
        MagicMock(),
    )
    options = {"kafka.client.id": "a=b"}
    assert mock_service.call_args.args[1] == KafkaTopic(
        "out.invalid:2", "done", options
    )
    (source,) = mock_service.return_value.start.call_args.args
    assert source == KafkaTopic("in.invalid:1", "raw", options)
