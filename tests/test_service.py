"""Tests for when the streaming service publishes windows and what state survives a restart."""

import random
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from slicemeter import (
    DocumentFolder,
    FolderTopic,
    ProcessorConfig,
    RulePolicy,
    WindowService,
)
from slicemeter.operators.strategies import from_python
from slicemeter.policy.remote import ExportedPolicy, RemotePolicy, RuleExportClient
from slicemeter.schemas import REJECTS
from slicemeter.sources.store import read_deliveries
from tests.brute_force import index_by_series_and_end, expected_windows
from tests.builders import (
    FileStreamSource,
    collect_dicts,
    make_df,
    make_message,
    record,
    make_rule,
    collect_tuples,
    make_payload,
    write_table,
)

CONFIG = ProcessorConfig(size=10, lateness=5)


class ServiceHarness:
    """Starts and stops a new service instance for each batch of messages."""

    def __init__(self, spark, base_dir, *configs):
        self.spark = spark
        self.configs = configs
        self.state = str(base_dir / "state")
        self.inbox = FileStreamSource(spark, base_dir, "ingest_messages")
        self.output = DocumentFolder(str(base_dir / "windows"))

    def service(self, sink=None):
        return WindowService(self.configs, sink or self.output, self.state)

    def run(self, *messages, sink=None):
        self.service(sink).drain(
            self.inbox.add(*messages) if messages else self.inbox.stream
        )
        return collect_tuples(
            self.output.read(self.spark), "window_end", "sample_count"
        )


def as_messages(rows):
    return [
        make_message(
            make_payload(r["ts"], r["metrics"], dnn=r["dnn"]), r["arrived_at"] / 1e6
        )
        for r in rows
    ]


def generate_records():
    rng, rows = random.Random(3), []
    for _ in range(60):
        ts = rng.choice([0, 60, 100, 190, 280]) + rng.randrange(25)
        metrics = {
            name: float(rng.randrange(9))
            for name in rng.sample("xyz", rng.randrange(3))
        }
        rows.append(
            record(
                ts,
                metrics,
                ts + rng.choice([0, 0, 6, 17, 40]),
                dnn=rng.choice("aabcde"),
            )
        )
    return sorted(rows, key=lambda row: row["arrived_at"])


def test_window_is_published_once_at_deadline_with_records_from_before_restart(
    spark, tmp_path
):
    harness = ServiceHarness(spark, tmp_path, CONFIG)
    assert (
        harness.run(
            make_message(make_payload(3), 3), make_message(make_payload(10**15), 4)
        )
        == []
    )
    assert harness.run(make_message(make_payload(9), 14.999)) == []
    # A malformed payload still advances the clock.
    assert harness.run(make_message(b"\xff", 15)) == [(10, 2)]
    assert harness.run(make_message(make_payload(9), 15)) == [(10, 2)]
    assert harness.run() == [(10, 2)]
    rejects_df = read_deliveries(spark, f"{harness.state}/rejects", REJECTS)
    assert collect_tuples(rejects_df, "reason", "payload") == [
        ("malformed_json", b"\xff")
    ]


def test_millisecond_timestamps_are_parked_and_far_future_window_still_closes(
    spark, tmp_path
):
    harness = ServiceHarness(spark, tmp_path, CONFIG)
    future_ts = 4 * 10**9
    millis_ts = 1741557600000
    history_df = make_df(
        spark, "ingest_messages", [make_message(make_payload(millis_ts, {"x": 0}), 0)]
    )
    harness.service().catch_up(history_df, 1)
    for i in (1, 2):
        millis_payload = make_payload(millis_ts + 1000 * i, {"x": i})
        assert (
            harness.run(make_message([millis_payload, make_payload(future_ts)], i))
            == []
        )
        state_df = spark.read.format("statestore").load(
            f"{harness.state}/checkpoints/windows"
        )
        assert state_df.count() == 1

    assert harness.run(make_message([], future_ts + 15)) == [(future_ts + 10, 2)]
    parked_rows = collect_tuples(
        harness.service().journal.parked(spark), "ts", "metrics"
    )
    assert parked_rows == [(millis_ts + 1000 * i, {"x": i}) for i in range(3)]


def test_config_change_requires_new_state_dir_but_can_reuse_output(spark, tmp_path):
    harness = ServiceHarness(spark, tmp_path, CONFIG)
    assert harness.run(make_message(make_payload(3), 3), make_message([], 25)) == [
        (10, 1)
    ]
    harness.configs = [ProcessorConfig(size=20, lateness=5)]
    with pytest.raises(ValueError, match="other window settings"):
        harness.run()
    harness.state = str(tmp_path / "new-state")
    assert harness.run() == [(10, 1), (20, 1)]


def test_crash_after_publish_does_not_duplicate_windows(spark, tmp_path):
    harness = ServiceHarness(spark, tmp_path, CONFIG)

    class CrashingSink:
        def publish(self, documents_df, delivery_id):
            harness.output.publish(documents_df, delivery_id)
            raise ConnectionError("lost")

    with pytest.raises(StreamingQueryException):
        harness.run(
            make_message(make_payload(3), 3),
            make_message(make_payload(16), 16),
            sink=CrashingSink(),
        )
    assert not spark.streams.active
    assert harness.run(make_message([], 25)) == [(10, 1), (20, 1)]


def test_batch_is_recomputed_from_state_after_cache_eviction(spark, tmp_path):
    fill_result = {"sample_count": 0, "metrics": {}}
    strategy = from_python(
        lambda window: None if window["window_end"] == 30 else fill_result
    )
    harness = ServiceHarness(spark, tmp_path, replace(CONFIG, strategy=strategy))

    class CacheClearingSink:
        def publish(self, documents_df, delivery_id):
            spark.catalog.clearCache()
            harness.output.publish(documents_df, delivery_id)

    harness.run(
        make_message([make_payload(3), make_payload(45)], 3),
        make_message([], 35),
        sink=CacheClearingSink(),
    )
    published = harness.run(
        make_message(make_payload(46), 46),
        make_message([], 65),
        sink=CacheClearingSink(),
    )
    assert published == [(10, 1), (20, 0), (40, 0), (50, 2), (60, 0)]


def test_lagging_partition_is_counted_within_out_of_order_tolerance(spark, tmp_path):
    harness = ServiceHarness(spark, tmp_path, CONFIG)
    for message in (
        make_message([], 17),
        make_message(make_payload(3), 14),
        make_message([], 18),
    ):
        harness.service().start(harness.inbox.add(message), disorder=3).wait()
    assert collect_tuples(harness.output.read(spark), "window_end", "sample_count") == [
        (10, 1)
    ]


def test_gaps_are_filled_as_clock_advances_until_series_state_expires(spark, tmp_path):
    harness = ServiceHarness(
        spark, tmp_path, replace(CONFIG, strategy="ZERO_FILL", ttl=25)
    )

    def count_series_in_state():
        reader = spark.read.format("statestore").option("stateVarName", "series")
        return reader.load(f"{harness.state}/checkpoints/windows").count()

    assert harness.run(
        make_message(make_payload(3, {"x": 1}), 3), make_message([], 24.999)
    ) == [(10, 1)]
    assert harness.run(make_message([], 25)) == [(10, 1), (20, 0)]
    assert count_series_in_state() == 1
    assert harness.run(make_message([], 500)) == [(10, 1), (20, 0), (30, 0)]
    assert count_series_in_state() == 0
    assert all(
        window["metrics"].keys() == {"x"}
        for window in collect_dicts(harness.output.read(spark))
    )


def test_multiple_processors_match_brute_force_across_catch_up_and_streaming(
    spark, tmp_path
):
    configs = [
        ProcessorConfig(
            size=25, slide=10, lateness=5, strategy="ZERO_FILL", ttl=50, start_time=7
        ),
        ProcessorConfig(size=12, lateness=0, strategy="ZERO_FILL"),
        ProcessorConfig(size=30, slide=15, lateness=20),
    ]
    harness = ServiceHarness(spark, tmp_path, *configs)
    rows = generate_records()
    cutover_ts = 112
    history = [row for row in rows if row["arrived_at"] < cutover_ts * 1e6]
    for _ in range(2):
        harness.service().catch_up(
            make_df(spark, "ingest_messages", as_messages(history)), cutover_ts
        )
    harness.run(*as_messages(rows[len(history) : -15]))
    harness.run(*as_messages(rows[-15:]), make_message([], 420))

    published = collect_dicts(harness.output.read(spark))
    for config in configs:
        actual = (
            window
            for window in published
            if window["window_duration_seconds"] == config.size
        )
        assert index_by_series_and_end(actual) == expected_windows(
            rows, config, 420, history_before=cutover_ts
        )


def test_nothing_is_published_until_rules_are_readable(spark, tmp_path):
    policy = RulePolicy(str(tmp_path / "policy_rules.parquet"))
    harness = ServiceHarness(spark, tmp_path, replace(CONFIG, policy=policy))
    with pytest.raises(StreamingQueryException):
        harness.run(
            make_message([make_payload(3), make_payload(3, dnn="lab")], 3),
            make_message([], 15),
        )
    assert harness.output.read(spark).isEmpty()

    write_table(tmp_path, "policy_rules", [make_rule(1, "deny", dnn="lab")])
    assert harness.run() == [(10, 1)]
    blocked_df = read_deliveries(
        spark, f"{harness.state}/blocked", "dnn string, reason string"
    )
    assert collect_tuples(blocked_df, "dnn", "reason") == [("lab", "denied by rule 1")]


@pytest.mark.parametrize("remote", [False, True])
def test_rule_changes_take_effect_without_restart(spark, tmp_path, remote):
    rules_path = write_table(tmp_path, "policy_rules", [])
    policy = (
        ExportedPolicy(rules_path, RemotePolicy(RuleExportClient))
        if remote
        else RulePolicy(rules_path)
    )
    harness = ServiceHarness(spark, tmp_path, replace(CONFIG, policy=policy))
    stream_df = harness.inbox.add(
        make_message(make_payload(3), 3), make_message(make_payload(16), 16)
    )
    running_service = harness.service().start(stream_df, interval=0)
    try:
        running_service.query.processAllAvailable()
        write_table(tmp_path, "policy_rules", [make_rule(1, "redact", "dnn")])
        harness.inbox.add(make_message([], 25))
    finally:
        running_service.shut_down()
    published = collect_tuples(harness.output.read(spark), "window_end", "dnn")
    assert published == [(10, "broadband"), (20, "[REDACTED]")]


def test_subscriber_skips_earlier_messages_and_closes_windows_while_idle(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/in")
    output = DocumentFolder(f"{tmp_path}/out")
    now = time.time()

    def produce(dnn, ts):
        topic.produce(
            make_df(
                spark,
                "ingest_messages",
                [make_message(make_payload(ts, dnn=dnn), now - 30)],
            )
        )

    produce("before", now - 30)
    topic.subscribe(spark)
    produce("due", now - 30)
    produce("still open", now + 3600)
    service = WindowService([CONFIG], output, f"{tmp_path}/state")
    service.start(topic.subscribe(spark), interval=0, wall_clock=True).shut_down()
    assert not spark.streams.active
    assert collect_tuples(output.read(spark), "dnn") == [("due",)]


@pytest.mark.parametrize("limit", [None, 1])
def test_wall_clock_mode_waits_for_rate_limited_backlog(spark, tmp_path, limit):
    topic = FolderTopic(f"{tmp_path}/in")
    output = DocumentFolder(f"{tmp_path}/out")
    stream_df = topic.subscribe(spark, limit=limit)
    # Every record is on time, but one topic partition is read far ahead of the other.
    for segment in ([(3, 0), (43, 1)], [(13, 0), (53, 1)], [(14, 0), (33, 0)]):
        messages = [
            make_message(make_payload(ts), ts, partition) for ts, partition in segment
        ]
        topic.produce(make_df(spark, "ingest_messages", messages), file_count=1)
    service = WindowService([CONFIG], output, f"{tmp_path}/state")
    service.start(stream_df, interval=0, wall_clock=True).shut_down()
    published = collect_tuples(output.read(spark), "window_end", "sample_count")
    assert published == [(10, 1), (20, 2), (40, 1), (50, 1), (60, 1)]


def test_each_message_is_read_once_for_windows_rejects_and_late_counts(spark, tmp_path):
    harness = ServiceHarness(spark, tmp_path, CONFIG)
    stream_df = harness.inbox.add(
        make_message([make_payload(3), 7], 3),
        make_message(make_payload(4), 30),
        make_message(None, 30),
    )
    running_service = harness.service().start(stream_df)
    running_service.wait()
    assert (
        sum(
            progress["numInputRows"]
            for progress in running_service.query.recentProgress
        )
        == 3
    )
    assert read_deliveries(spark, f"{harness.state}/rejects", REJECTS).count() == 2
    assert collect_tuples(harness.service().journal.windows(spark), "late_count") == [
        (1,)
    ]


def test_journal_includes_filled_and_blocked_windows_without_double_counting(
    spark, tmp_path
):
    policy = RulePolicy(
        write_table(tmp_path, "policy_rules", [make_rule(1, "deny", dnn="lab")])
    )
    config = replace(CONFIG, strategy="ZERO_FILL", ttl=15, policy=policy)
    harness = ServiceHarness(spark, tmp_path, config)
    stream_df = harness.inbox.add(
        make_message(
            [make_payload(3, {"y": 1, "x": 2}), make_payload(3, dnn="lab")], 3
        ),
        make_message(
            [make_payload(4), make_payload(4), make_payload(5, dnn="slow")], 25
        ),
    )

    class CrashingSink:
        def publish(self, documents_df, delivery_id):
            raise ConnectionError("lost")

    with pytest.raises(StreamingQueryException):
        WindowService([config], CrashingSink(), harness.state, full_journal=True).drain(
            stream_df
        )
    service = WindowService([config], harness.output, harness.state, full_journal=True)
    service.drain(stream_df)

    columns = (
        "dnn",
        "window_end",
        "published",
        "sample_count",
        "late_count",
        "metric_names",
    )
    assert collect_tuples(service.journal.windows(spark), *columns) == [
        ("broadband", 10, True, 1, 2, "x,y"),
        ("broadband", 20, True, 0, 0, "x,y"),
        ("lab", 10, True, 1, 0, ""),
        ("lab", 20, True, 0, 0, ""),
        ("slow", 10, False, 0, 1, ""),
    ]
    decisions = collect_tuples(service.journal.decisions(spark), "dnn", "allowed")
    assert decisions == [("broadband", True)] * 2 + [("lab", False)] * 2
    assert collect_tuples(harness.output.read(spark), "dnn") == [("broadband",)] * 2


def test_policy_evaluated_windows_are_computed_once_for_all_outputs(spark, tmp_path):
    fill_calls = spark.sparkContext.accumulator(0)

    def count_and_fill(_window):
        fill_calls.add(1)
        return {"sample_count": 0, "metrics": {}}

    rules = [
        make_rule(1, "deny", dnn="lab"),
        make_rule(2, "drop", "x"),
        make_rule(3, "redact", "dnn"),
    ]
    rules_path = write_table(tmp_path, "policy_rules", rules)
    policy = ExportedPolicy(rules_path, RemotePolicy(RuleExportClient))
    config = replace(CONFIG, strategy=from_python(count_and_fill), policy=policy)
    harness = ServiceHarness(spark, tmp_path, config)
    duplicates = [
        make_message(
            [
                make_payload(3, {"x": 1, "y": None}),
                make_payload(3, dnn="lab", event=None),
            ],
            3,
        )
    ] * 2
    service = WindowService([config], harness.output, harness.state, full_journal=True)
    service.drain(
        harness.inbox.add(
            *duplicates,
            make_message(make_payload(4, dnn=None), 4),
            make_message(None, 25),
        )
    )

    columns = ("dnn", "event", "window_end", "sample_count", "metric_names")
    assert collect_tuples(service.journal.windows(spark), *columns) == [
        ("broadband", "LINK_QUALITY", 10, 2, "x"),
        ("broadband", "LINK_QUALITY", 20, 0, ""),
        ("lab", "", 10, 2, ""),
        ("lab", "", 20, 0, ""),
    ]
    assert fill_calls.value == 2


def test_rejected_late_and_parked_records_are_detected_in_one_pass(
    spark, tmp_path, capsys
):
    sliding_config = ProcessorConfig(size=20, slide=10, lateness=0, start_time=107)
    harness = ServiceHarness(spark, tmp_path, CONFIG, sliding_config)
    millis_ts = 1741557600000
    stream_df = harness.inbox.add(
        *[
            make_message(
                [
                    make_payload(3, {"x": 1}),
                    make_payload(3, dnn=None),
                    make_payload(millis_ts, {"x": 2}),
                ],
                15,
            )
        ]
        * 2,
        make_message([make_payload(None), make_payload(millis_ts, dnn=None)], 16),
        make_message(make_payload(112), 116.999),
        make_message(make_payload(113, event=None), 117),
        make_message(None, 118),
        make_message([], 119),
    )
    service = harness.service()
    running_service = service.start(stream_df)
    running_service.wait()

    rejects_df = read_deliveries(spark, f"{harness.state}/rejects", REJECTS)
    assert collect_tuples(rejects_df.groupBy("reason").count(), "reason", "count") == [
        ("bad_timestamp", 1),
        ("malformed_json", 1),
        ("missing_required_tag", 3),
    ]
    late_counts = collect_tuples(
        service.journal.windows(spark), "event", "window_end", "late_count"
    )
    assert late_counts == [("", 117, 1), ("LINK_QUALITY", 10, 2)]
    assert (
        collect_tuples(service.journal.parked(spark), "ts", "metrics")
        == [(millis_ts, {"x": 2})] * 2
    )
    running_service.query.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 1


def test_journal_is_empty_when_no_record_is_late_for_a_window(spark, tmp_path):
    harness = ServiceHarness(spark, tmp_path, replace(CONFIG, start_time=100))
    assert harness.run(
        make_message(make_payload(103), 114.999), make_message(make_payload(99), 200)
    ) == [(110, 1)]
    assert not list((tmp_path / "state").glob("*/delivery=*"))


def columns_sent_to_python(plan):
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    if plan.nodeName().startswith("TransformWithState"):
        return set(children[0].schema().fieldNames())
    return {name for child in children for name in columns_sent_to_python(child)}


def test_gap_filling_prunes_unused_columns_and_uses_each_processor_config(
    spark, tmp_path
):
    tumbling_config = replace(CONFIG, strategy="ZERO_FILL", ttl=20)
    sliding_config = ProcessorConfig(
        size=20, slide=15, lateness=30, strategy="ZERO_FILL"
    )
    harness = ServiceHarness(spark, tmp_path, tumbling_config, sliding_config)
    duplicate = make_message(
        [
            make_payload(3, {"x": 1}),
            make_payload(4, event=None),
            make_payload(5, dnn=None),
        ],
        6,
    )
    stream_df = harness.inbox.add(
        duplicate, duplicate, make_message(None, 7), make_message([], 74)
    )
    running_service = harness.service().start(stream_df)
    running_service.wait()

    windows_df = harness.output.read(spark).selectExpr(
        "*", "map_keys(metrics) AS names"
    )
    expected = [(10, 10, 2), (10, 20, 0), (10, 30, 0), (20, 15, 2), (20, 30, 0)]
    assert collect_tuples(
        windows_df,
        "event",
        "names",
        "window_duration_seconds",
        "window_end",
        "sample_count",
    ) == [
        (*series, *window)
        for series in [("", []), ("LINK_QUALITY", ["x"])]
        for window in expected
    ]
    plan = running_service.query._jsq.streamingQuery().lastExecution().executedPlan()
    columns = columns_sent_to_python(plan)
    assert "fill_until" in columns
    assert not columns & {"closes_at", "run_end", "slide", "lateness"}
